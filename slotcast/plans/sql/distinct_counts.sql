-- The exact numbers that the sketches estimate.
SELECT column_name, extract_name, count(DISTINCT category) AS distinct_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM {training_set})
UNPIVOT (category FOR column_name IN (frozen_placement_id, frozen_content_id, container_id, component_name, slot_names,
                                      container_type, component_namespace, component_display_name, customer_targeting,
                                      site, objective, intent))
GROUP BY column_name, ROLLUP (extract_name)
