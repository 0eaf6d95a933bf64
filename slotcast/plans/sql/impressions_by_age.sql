SELECT container_type, days_interval, count(*) AS n, count(DISTINCT frozen_placement_id) AS placements,
       sum(impressions)::BIGINT AS impressions, median(impressions) AS median_impressions,
       avg((impressions < 10)::INT) AS low_share
FROM {interval_dataset}
WHERE impressions IS NOT NULL AND days_interval IS NOT NULL
GROUP BY container_type, days_interval
