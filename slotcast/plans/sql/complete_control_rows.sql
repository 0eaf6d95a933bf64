SELECT metric_line, property_line, impressions, floor((epoch(day) - epoch(time)) / 86400)::BIGINT AS days,
       guarantee_percentage, container_id_label, component_name, slot_names, container_type, component_namespace,
       component_display_name, customer_targeting, site, objective, intent
FROM {training_set}
JOIN {readable_days} AS dates ON dates.text = metrics_day
JOIN {readable_times} AS times ON times.text = start_date
WHERE weblab = 'missing' AND impressions IS NOT NULL
