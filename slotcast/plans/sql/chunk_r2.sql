SELECT run_name, chunk_no, count(*) AS n,
       if(min(actual) < max(actual), 1 - sum((actual - prediction) ** 2) / sum((actual - mean) ** 2), NULL) AS r2
FROM (
    SELECT *, avg(actual) OVER (PARTITION BY run_name, chunk_no) AS mean FROM {scored_rows}
    WHERE learning_type = 'regression'
)
GROUP BY run_name, chunk_no
