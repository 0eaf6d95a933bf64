SELECT (row_number() OVER (ORDER BY metric_line, property_line))::INT AS row_no, *
FROM {training_set}
QUALIFY row_no <= 5
