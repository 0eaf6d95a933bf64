SELECT run_name, actual, count(*) AS n, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       avg((actual - prediction) ** 2) AS mse
FROM {scored_rows}
GROUP BY run_name, actual
