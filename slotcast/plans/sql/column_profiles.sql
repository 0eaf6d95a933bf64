SELECT table_name, column_name, column_no, data_type, if(data_type = 'string', 'categorical', 'numeric') AS role,
       count(cells.column_name) AS n_rows, n_rows - count(value) AS null_count,
       null_count > 0 AS any_null, null_count = n_rows AS all_null
FROM {extract_columns} LEFT JOIN {extract_cells} AS cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_no, data_type
