SELECT metric_line, property_line, row_number() OVER (ORDER BY metric_line, property_line) AS row_no,
       ceil(row_no / 1000)::BIGINT AS chunk_no
FROM {joined_metrics}
