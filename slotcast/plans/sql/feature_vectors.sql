-- A value has a slot if it holds a ten-thousandth of the training rows.
WITH profiles AS (
    SELECT property_line, frozen_placement_id, if(frozen_placement_id % 5 = 0, 'validate', 'train') AS role,
           count(*) AS lines, guarantee_percentage, container_id_label::DOUBLE AS container_id_label,
           [component_name, slot_names, container_type, component_namespace, component_display_name,
            customer_targeting, site, objective, intent] AS categories
    FROM {training_set} WHERE weblab = 'missing' AND impressions IS NOT NULL GROUP BY ALL
),
cells AS (SELECT *, generate_subscripts(categories, 1) AS block, unnest(categories) AS category FROM profiles),
slots AS (
    SELECT block, category, (1 + row_number() OVER (ORDER BY block, category))::INT AS slot
    FROM cells WHERE role = 'train' GROUP BY block, category
    HAVING 10000 * sum(lines) >= (SELECT sum(lines) FROM profiles WHERE role = 'train')
)
SELECT property_line, frozen_placement_id, role, lines, guarantee_percentage, container_id_label,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS ones,
       (SELECT 2 + count(*) FROM slots)::INT AS width
FROM cells LEFT JOIN slots USING (block, category)
GROUP BY property_line, frozen_placement_id, role, lines, guarantee_percentage, container_id_label
