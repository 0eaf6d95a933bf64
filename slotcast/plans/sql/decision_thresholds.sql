WITH steps AS (
    SELECT run_name, prediction + 0 AS threshold, count_if(actual >= 1) AS positives, count_if(actual < 1) AS negatives
    FROM {scored_rows} WHERE learning_type = 'classification' GROUP BY ALL
), curve AS (
    SELECT *, (sum(positives) OVER falling)::BIGINT AS true_positives, (sum(negatives) OVER falling)::BIGINT AS false_positives,
           nullif(sum(positives) OVER run, 0) AS all_positives, nullif(sum(negatives) OVER run, 0) AS all_negatives
    FROM steps WINDOW run AS (PARTITION BY run_name), falling AS (PARTITION BY run_name ORDER BY threshold DESC)
)
SELECT run_name, threshold, true_positives, false_positives,
       true_positives / (true_positives + false_positives) AS precision_score,
       true_positives / all_positives AS recall_score, false_positives / all_negatives AS false_positive_rate,
       sum(positives * (all_negatives - false_positives + negatives / 2)) OVER (PARTITION BY run_name)
           / all_positives / all_negatives AS auc,
       row_number() OVER (PARTITION BY run_name ORDER BY true_positives - false_positives DESC, threshold DESC) = 1 AS is_best
FROM curve
