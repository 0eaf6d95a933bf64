SELECT frozen_content_id, frozen_placement_id, guarantee_percentage, placements.created_by AS created_by_x,
       component_name, content_metadata.created_by AS created_by_y
FROM {placements} AS placements RIGHT JOIN content_metadata USING (frozen_content_id)
