-- The chance of every finite score of a classification run. Each step of a run's curve starts after the one before,
-- and ends where the mean outcome since then is least.
WITH RECURSIVE points AS (
    SELECT run_name, prediction + 0 AS x, sum(count(*)) OVER rising AS rows_through,
           sum(count_if(actual >= 1)) OVER rising AS positives_through
    FROM {scored_rows} WHERE learning_type = 'classification' AND frozen_placement_id % 5 <> 0
    GROUP BY run_name, prediction + 0 WINDOW rising AS (PARTITION BY run_name ORDER BY prediction + 0)
),
steps AS (
    SELECT DISTINCT run_name, '-inf'::DOUBLE AS last, 0::HUGEINT AS rows_done, 0::HUGEINT AS positives_done,
           NULL::DOUBLE AS level
    FROM points
    UNION ALL
    SELECT run_name, x, rows_through, positives_through, (positives_through - positives_done) / (rows_through - rows_done)
    FROM steps JOIN points USING (run_name) WHERE x > last
    QUALIFY row_number() OVER (
        PARTITION BY run_name ORDER BY (positives_through - positives_done) / (rows_through - rows_done), x DESC) = 1
),
fitted AS (
    SELECT points.run_name, x, level FROM points ASOF JOIN steps ON points.run_name = steps.run_name AND x <= last
),
scores AS (
    SELECT DISTINCT run_name, prediction + 0 AS prediction
    FROM prediction_log WHERE learning_type = 'classification' AND isfinite(prediction)
)
SELECT scores.run_name, prediction,
       if(below.x < above.x, below.level + (above.level - below.level) * (prediction - below.x) / (above.x - below.x),
          coalesce(below.level, above.level)) AS chance
FROM scores
ASOF LEFT JOIN fitted AS below ON scores.run_name = below.run_name AND prediction >= below.x
ASOF LEFT JOIN fitted AS above ON scores.run_name = above.run_name AND prediction <= above.x
