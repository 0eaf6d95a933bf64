SELECT file_line, file_name, frozen_placement_id, impressions, metrics_hour
FROM {checked_lines}
WHERE layout IN ('hourly', 'hourly_swapped') AND status = 'good'
