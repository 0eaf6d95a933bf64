SELECT metric_line, property_line, extract_name, frozen_placement_id, metrics_day, impressions,
       coalesce(site, 'missing') AS site,
       coalesce(language, 'missing') AS language,
       coalesce(slot_names, 'missing') AS slot_names,
       container_id,
       coalesce(container_type, 'missing') AS container_type,
       customer_targeting, weblab, start_date, code AS container_id_label, frozen_content_id, creative_id,
       guarantee_percentage, component_name, component_namespace, component_display_name, intent, objective
FROM {joined_metrics}
JOIN {first_seen_dictionaries} ON column_name = 'container_id' AND category = container_id
