SELECT run_name, count(chunk_no) AS chunks, coalesce(sum(n), 0)::BIGINT AS n, avg(accuracy) AS mean_chunk_accuracy,
       sum(correct) / sum(n) AS pooled_accuracy
FROM (SELECT DISTINCT run_name FROM prediction_log WHERE learning_type = 'classification')
LEFT JOIN {chunk_accuracy} USING (run_name)
GROUP BY run_name
