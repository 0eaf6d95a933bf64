SELECT column_name, category, count(*) AS n, count(DISTINCT frozen_placement_id) AS placements,
       min(chunk_no) AS first_chunk
FROM (
    SELECT * FROM {training_set}
    JOIN {chunk_numbers} USING (metric_line, property_line)
    JOIN {chunk_roles} USING (chunk_no)
    WHERE weblab = 'missing'
)
UNPIVOT (category FOR column_name IN (component_name, slot_names, container_type, component_namespace,
                                      component_display_name, customer_targeting, site, objective, intent,
                                      container_id))
GROUP BY column_name, category
HAVING bool_and(prefix75 = 'validate')
