-- Every value of the seven profiled extracts, as text.
SELECT 'placement_metrics' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM placement_metrics)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'hourly_metrics', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hourly_metrics)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'placement_metadata', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {placements})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'placement_properties', * FROM (SELECT COLUMNS(*)::VARCHAR FROM placement_properties)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'content_metadata', * FROM (SELECT COLUMNS(*)::VARCHAR FROM content_metadata)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'creative_metadata', * FROM (SELECT COLUMNS(*)::VARCHAR FROM creative_metadata)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'content_language', * FROM (SELECT COLUMNS(*)::VARCHAR FROM content_language)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
