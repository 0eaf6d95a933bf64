SELECT run_name, chunk_no, frozen_placement_id, actual, if(isfinite(prediction), prediction, NULL) AS prediction, chance
FROM prediction_log LEFT JOIN {score_chances} USING (run_name, prediction)
WHERE learning_type = 'classification'
