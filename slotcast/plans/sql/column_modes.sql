WITH counts AS (
    SELECT table_name, column_name, value, count(*) AS n FROM {extract_cells} WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, first(value ORDER BY n DESC, value) AS mode_value, coalesce(max(n), 0) AS n,
       count(value) AS distinct_values
FROM {extract_columns} LEFT JOIN counts USING (table_name, column_name)
WHERE data_type = 'string'
GROUP BY table_name, column_name
