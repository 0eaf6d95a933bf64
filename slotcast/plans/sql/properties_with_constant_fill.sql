SELECT property_line, frozen_placement_id,
       coalesce(container_type, 'unknown_flag') AS container_type,
       coalesce(container_id, 'unknown_flag') AS container_id,
       coalesce(slot_names, 'unknown_flag') AS slot_names,
       coalesce(merchant_id, 'unknown_flag') AS merchant_id,
       coalesce(site, 'unknown_flag') AS site,
       coalesce(weblab, 'unknown_flag') AS weblab,
       coalesce(bullseye, median(bullseye) OVER ()) AS bullseye,
       coalesce(is_recognized, 'unknown_flag') AS is_recognized,
       coalesce(parent_browse_nodes, 'unknown_flag') AS parent_browse_nodes,
       coalesce(store_names, 'unknown_flag') AS store_names,
       coalesce(start_date, 'unknown_flag') AS start_date,
       coalesce(end_date, 'unknown_flag') AS end_date,
       coalesce(language, 'unknown_flag') AS language,
       coalesce(customer_targeting, 'unknown_flag') AS customer_targeting
FROM placement_properties
