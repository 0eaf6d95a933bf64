SELECT frozen_placement_id, day AS metrics_day, metric_line, extract_name, impressions
FROM placement_metrics JOIN {readable_days} ON text = placement_metrics.metrics_day
QUALIFY row_number() OVER (PARTITION BY frozen_placement_id, day ORDER BY metric_line DESC) = 1
