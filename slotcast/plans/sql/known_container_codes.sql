SELECT container_id, row_number() OVER (ORDER BY container_id) - 1 AS code
FROM known_containers
WHERE container_id IS NOT NULL
GROUP BY container_id
