SELECT * EXCLUDE (chunk_no) FROM {class_reports} WHERE chunk_no IS NULL
