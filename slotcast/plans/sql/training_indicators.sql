WITH cells AS (
    SELECT metric_line, property_line, generate_subscripts(categories, 1) AS block, unnest(categories) AS category
    FROM (SELECT *, [component_name, slot_names, container_type, component_namespace, component_display_name,
                     customer_targeting, site, objective, intent] AS categories FROM {training_set})
),
placed AS (SELECT *, (1 + dense_rank() OVER (ORDER BY block, category))::INT AS place FROM cells)
SELECT metric_line, property_line, guarantee_percentage, container_id_label, list(place ORDER BY place) AS ones,
       (SELECT max(place) + 1 FROM placed) AS width
FROM {control_rows} JOIN placed USING (metric_line, property_line)
GROUP BY metric_line, property_line, guarantee_percentage, container_id_label
