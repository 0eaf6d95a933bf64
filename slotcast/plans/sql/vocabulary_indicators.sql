WITH places AS (
    SELECT list_position(['slot_names', 'container_type', 'component_name', 'component_namespace', 'site'], column_name)
               AS block,
           category, (row_number() OVER (ORDER BY block, category) - 1)::INT AS place
    FROM {sorted_dictionaries}
    WHERE block IS NOT NULL AND category IS NOT NULL
),
cells AS (
    SELECT hour_line, property_line, unnest([1, 2, 3, 4, 5]) AS block,
           unnest([slot_names, container_type, component_name, component_namespace, site]) AS category
    FROM {interval_dataset}
)
SELECT hour_line, property_line, coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS ones,
       (SELECT count(*) FROM places)::INT AS width
FROM cells LEFT JOIN places USING (block, category)
GROUP BY hour_line, property_line
