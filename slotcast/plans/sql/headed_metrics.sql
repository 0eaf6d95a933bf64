SELECT file_line, file_name, frozen_placement_id, metrics_day, impressions
FROM {checked_lines}
WHERE layout = 'daily' AND status = 'good'
