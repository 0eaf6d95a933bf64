SELECT metric_line, property_line, extract_name, frozen_placement_id, metrics_day, impressions,
       site, language, slot_names,
       coalesce(container_id, 'missing') AS container_id,
       container_type,
       coalesce(customer_targeting, 'allCustomer') AS customer_targeting,
       weblab, start_date, frozen_content_id, creative_id,
       coalesce(guarantee_percentage, 0) AS guarantee_percentage,
       coalesce(component_name, 'missing') AS component_name,
       coalesce(component_namespace, 'missing') AS component_namespace,
       coalesce(component_display_name, 'missing') AS component_display_name,
       coalesce(intent, 'missing') AS intent,
       coalesce(objective, 'missing') AS objective
FROM placement_metrics
JOIN placement_properties USING (frozen_placement_id)
JOIN {placements} USING (frozen_placement_id)
JOIN content_metadata USING (frozen_content_id)
JOIN creative_metadata USING (creative_id)
