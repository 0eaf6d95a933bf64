WITH rows AS (
    SELECT run_name, prediction + 0 AS prediction, chance, frozen_placement_id % 5 = 0 AS is_held_out,
           avg(pow(chance - (actual >= 1)::INT, 2)) FILTER (is_held_out) OVER (PARTITION BY run_name) AS held_out_error
    FROM {scored_rows} JOIN {score_chances} USING (run_name, prediction) WHERE learning_type = 'classification'
)
SELECT run_name, prediction, count_if(NOT is_held_out)::BIGINT AS n_fitted, count_if(is_held_out)::BIGINT AS n_held_out,
       any_value(chance) AS chance, any_value(held_out_error) AS held_out_error
FROM rows
GROUP BY run_name, prediction
