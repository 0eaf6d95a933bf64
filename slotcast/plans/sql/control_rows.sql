SELECT metric_line, property_line, impressions, guarantee_percentage, container_id_label, component_name, slot_names,
       container_type, component_namespace, component_display_name, customer_targeting, site, objective, intent
FROM {training_set}
WHERE weblab = 'missing' AND impressions IS NOT NULL
