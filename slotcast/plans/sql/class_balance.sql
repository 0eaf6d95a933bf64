WITH members AS (
    SELECT 'full' AS population, * FROM {training_set}
    UNION ALL SELECT 'no_auto_created', * FROM {hand_made_population}
    UNION ALL SELECT 'marketing', * FROM {marketing_population}
    UNION ALL SELECT 'both', * FROM {hand_made_marketing_population}
),
counted AS (
    SELECT population, class6 AS label, members.impressions, guarantee_percentage
    FROM members JOIN {impression_labels} USING (metric_line)
    WHERE weblab = 'missing' AND members.impressions IS NOT NULL
),
every_class AS (
    SELECT population, unnest([0, 1, 2, 3, 4, 5]) AS label
    FROM (VALUES ('full'), ('no_auto_created'), ('marketing'), ('both')) AS populations(population)
)
SELECT population, label, count(impressions) AS n,
       count(impressions) / nullif(sum(count(impressions)) OVER (PARTITION BY population), 0) AS share,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       avg(guarantee_percentage) AS mean_guarantee
FROM every_class LEFT JOIN counted USING (population, label)
GROUP BY population, label
