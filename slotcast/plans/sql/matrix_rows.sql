-- The exported rows without their split, which is drawn at random.
WITH rows AS {training_set},
cells AS (
    SELECT metric_line, property_line, generate_subscripts(categories, 1) AS block, unnest(categories) AS category
    FROM (SELECT *, [component_name, slot_names, container_type, component_namespace, component_display_name,
                     customer_targeting, site] AS categories FROM rows)
),
placed AS (SELECT *, (1 + dense_rank() OVER (ORDER BY block, category))::INT AS place FROM cells),
encoded AS (SELECT metric_line, property_line, list(place ORDER BY place) AS ones FROM placed GROUP BY ALL)
SELECT metric_line, property_line, ceil(row_no / 100000)::BIGINT AS chunk_no, class_one_based AS label,
       guarantee_percentage, container_id_label, ones, (SELECT max(place) + 1 FROM placed) AS width
FROM rows
JOIN encoded USING (metric_line, property_line)
JOIN {chunk_numbers} USING (metric_line, property_line)
JOIN {impression_labels} USING (metric_line)
WHERE weblab = 'missing'
