SELECT * REPLACE (CASE WHEN isfinite(guarantee_percentage) THEN guarantee_percentage END AS guarantee_percentage)
FROM placement_metadata
