SELECT table_name, column_name, ordinal_position::INT AS column_no,
       if(data_type = 'VARCHAR', 'string', lower(data_type)) AS data_type
FROM information_schema.columns
WHERE table_name IN ('placement_metrics', 'hourly_metrics', 'placement_metadata', 'placement_properties',
                     'content_metadata', 'creative_metadata', 'content_language')
