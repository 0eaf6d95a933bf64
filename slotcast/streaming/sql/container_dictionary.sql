-- The codes are those of lines that arrive in ascending order.
SELECT coalesce(container_id, 'missing') AS container_id, row_number() OVER (ORDER BY min(property_line)) AS code,
       min(property_line) AS first_line, count(*) AS n
FROM placement_properties
GROUP BY 1
