SELECT column_name, category,
       if(category IS NULL, -1, row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1) AS code
FROM (SELECT column_name, category FROM category_values UNION SELECT 'container_id', container_id FROM known_containers)
