-- Of eight buckets, a busy placement would fill more than half of one.
WITH lines AS (
    SELECT 'placement_metrics' AS table_name, frozen_placement_id, impressions FROM placement_metrics
    UNION ALL
    SELECT 'hourly_metrics', frozen_placement_id, impressions FROM hourly_metrics
)
SELECT table_name, frozen_placement_id, 16 * count(*) > sum(count(*)) OVER (PARTITION BY table_name) AS is_busy,
       count(*) AS lines, try_cast(sum(impressions) AS BIGINT) AS impressions
FROM lines
GROUP BY table_name, frozen_placement_id
