SELECT run_name, actual, count(*) AS n, min(prediction) AS min_prediction, max(prediction) AS max_prediction
FROM {scored_rows}
WHERE learning_type = 'regression'
GROUP BY run_name, actual
