SELECT run_name, count(*) AS n, avg((actual - prediction) ** 2) AS mse,
       if(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2
FROM {scored_rows}
WHERE learning_type = 'regression'
GROUP BY run_name
