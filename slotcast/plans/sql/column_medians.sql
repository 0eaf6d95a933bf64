SELECT 'placement_metrics' AS table_name, 'impressions' AS column_name, count(impressions) AS n,
       median(impressions) AS median_value, max(impressions)::DOUBLE AS max_value
FROM placement_metrics
UNION ALL
SELECT 'hourly_metrics', 'impressions', count(impressions), median(impressions), max(impressions) FROM hourly_metrics
UNION ALL
SELECT 'placement_metadata', 'guarantee_percentage', count(guarantee_percentage), median(guarantee_percentage),
       max(guarantee_percentage)
FROM {placements}
UNION ALL
SELECT 'placement_properties', 'bullseye', count(bullseye), median(bullseye), max(bullseye) FROM placement_properties
