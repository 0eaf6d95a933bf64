SELECT hour_line, property_line, frozen_placement_id, impressions, site, slot_names
FROM hourly_metrics LEFT JOIN placement_properties USING (frozen_placement_id)
