-- The fit at a point is the greatest, over starts up to it, of the least mean over ends from it on.
WITH points AS (
    SELECT guarantee_percentage AS x, count(*) AS n, sum(impressions) AS total,
           sum(count(*)) OVER (ORDER BY x) AS rows_through, sum(sum(impressions)) OVER (ORDER BY x) AS total_through
    FROM {interval_dataset} WHERE impressions IS NOT NULL GROUP BY x
),
spans AS (
    SELECT finish.x, finish.n, finish.total,
           min((finish.total_through - start.total_through + start.total)
               / (finish.rows_through - start.rows_through + start.n))
               OVER (PARTITION BY start.x ORDER BY finish.x DESC) AS least_mean
    FROM points AS start JOIN points AS finish ON start.x <= finish.x
)
SELECT x AS guarantee_percentage, n, total / n AS mean_impressions, max(least_mean) AS fitted
FROM spans
GROUP BY x, n, total
