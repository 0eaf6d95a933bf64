SELECT column_name, category, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS rank_no
FROM {training_set}
UNPIVOT (category FOR column_name IN (component_name, slot_names, container_type, component_namespace,
                                      component_display_name, customer_targeting, site, objective, intent,
                                      container_id, weblab))
GROUP BY column_name, category
