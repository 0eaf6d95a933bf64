SELECT * FROM {class_reports} WHERE chunk_no IS NOT NULL
