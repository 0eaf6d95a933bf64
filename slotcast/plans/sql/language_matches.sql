SELECT property_line, frozen_placement_id, frozen_content_id, language_code
FROM placement_properties
JOIN placement_metadata USING (frozen_placement_id)
JOIN content_language USING (frozen_content_id)
WHERE language IS NOT DISTINCT FROM language_code
