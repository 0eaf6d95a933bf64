SELECT column_name, category, count(*) AS estimate,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS total_rows
FROM (SELECT COLUMNS(*)::VARCHAR FROM {training_set})
UNPIVOT (category FOR column_name IN (container_id, component_name, component_display_name, slot_names,
                                      frozen_placement_id))
GROUP BY column_name, category
QUALIFY 100 * estimate >= total_rows
