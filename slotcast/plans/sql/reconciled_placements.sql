SELECT frozen_placement_id, property_line,
       CASE WHEN placements.frozen_placement_id IS NULL THEN 'properties'
            WHEN property_line IS NULL THEN 'metadata' ELSE 'both' END AS found_in,
       frozen_content_id, guarantee_percentage, site, container_id
FROM {placements} AS placements FULL JOIN placement_properties USING (frozen_placement_id)
