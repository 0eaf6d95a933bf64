SELECT column_name, coalesce(value, 'missing') AS category,
       row_number() OVER (PARTITION BY column_name ORDER BY min(property_line)) AS code
FROM placement_properties
UNPIVOT INCLUDE NULLS (value FOR column_name IN (container_id, container_type, slot_names, merchant_id, site))
GROUP BY column_name, category
