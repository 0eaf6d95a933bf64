WITH fills AS (
    SELECT map(list(column_name), list(mode_value)) AS modes,
           (SELECT median(bullseye) FROM placement_properties) AS middle
    FROM {column_modes}
    WHERE table_name = 'placement_properties'
)
SELECT property_line, frozen_placement_id,
       coalesce(container_type, modes['container_type']) AS container_type,
       coalesce(container_id, modes['container_id']) AS container_id,
       coalesce(slot_names, modes['slot_names']) AS slot_names,
       coalesce(merchant_id, modes['merchant_id']) AS merchant_id,
       coalesce(site, modes['site']) AS site,
       coalesce(weblab, modes['weblab']) AS weblab,
       coalesce(bullseye, middle) AS bullseye,
       coalesce(is_recognized, modes['is_recognized']) AS is_recognized,
       coalesce(parent_browse_nodes, modes['parent_browse_nodes']) AS parent_browse_nodes,
       coalesce(store_names, modes['store_names']) AS store_names,
       coalesce(start_date, modes['start_date']) AS start_date,
       coalesce(end_date, modes['end_date']) AS end_date,
       coalesce(language, modes['language']) AS language,
       coalesce(customer_targeting, modes['customer_targeting']) AS customer_targeting
FROM placement_properties, fills
