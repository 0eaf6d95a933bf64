SELECT frozen_placement_id, time::DATE AS metrics_day, count(*) AS n,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       max(time) AS last_hour, least(length(greatest(sum(impressions), 0)::VARCHAR) - 1, 5)::INT AS label
FROM hourly_metrics JOIN {readable_times} ON text = metrics_hour
GROUP BY frozen_placement_id, metrics_day
