SELECT * REPLACE (
    coalesce(component_name, 'unknown_flag') AS component_name,
    coalesce(component_namespace, 'unknown_flag') AS component_namespace,
    coalesce(created_by_y, 'unknown_flag') AS created_by_y,
    coalesce(container_type, 'unknown_flag') AS container_type,
    coalesce(container_id, 'unknown_flag') AS container_id,
    coalesce(slot_names, 'unknown_flag') AS slot_names,
    coalesce(site, 'unknown_flag') AS site,
    coalesce(merchant_id, 'unknown_flag') AS merchant_id
)
FROM {joined_hours}
