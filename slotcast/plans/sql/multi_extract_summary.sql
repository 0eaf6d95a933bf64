SELECT extract_name, metric_rows,
       count(metric_line) AS written_rows,
       count(DISTINCT frozen_placement_id) AS placements,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       max(container_id_label) AS max_label
FROM (SELECT extract_name, count(*) AS metric_rows FROM placement_metrics GROUP BY ALL)
LEFT JOIN {training_set} USING (extract_name)
GROUP BY extract_name, metric_rows
