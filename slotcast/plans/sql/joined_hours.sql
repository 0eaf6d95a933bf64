-- The hourly rows before categories are filled.
SELECT hour_line, property_line, frozen_placement_id, impressions, time AS metrics_hour, frozen_content_id,
       coalesce(guarantee_percentage, 0) AS guarantee_percentage,
       coalesce(placements.created_by, '0') AS created_by_x,
       component_name, component_namespace, content_metadata.created_by AS created_by_y,
       container_type, container_id, slot_names, site, start_time AS start_date, end_time AS end_date,
       floor((epoch(time) - epoch(start_time)) / 86400)::BIGINT AS days_interval,
       (epoch(time) - epoch(start_time)) / 3600 AS hours_interval,
       merchant_id, (epoch(time) - epoch(start_time))::BIGINT AS seconds_interval
FROM hourly_metrics
JOIN {placements} AS placements USING (frozen_placement_id)
JOIN content_metadata USING (frozen_content_id)
JOIN placement_properties USING (frozen_placement_id)
JOIN {schedule_times} USING (property_line)
LEFT JOIN {readable_times} ON text = hourly_metrics.metrics_hour
