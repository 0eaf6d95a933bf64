WITH digits AS (
    SELECT metric_line, impressions,
           if(impressions IS NULL, 6, least(length(greatest(impressions, 0)::VARCHAR) - 1, 6))::INT AS class7
    FROM placement_metrics
)
SELECT metric_line, impressions, least(class7, 1) AS class2, least(class7, 4) AS class5, least(class7, 5) AS class6,
       class7, if(class7 < 5, class7 + 1, 0) AS class_one_based, if(impressions > 10, 1, 0) AS above_threshold
FROM digits
