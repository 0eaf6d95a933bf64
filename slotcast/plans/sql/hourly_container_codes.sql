SELECT hour_line, property_line, container_id, coalesce(code, -1) AS code
FROM {interval_dataset} LEFT JOIN {known_container_codes} USING (container_id)
