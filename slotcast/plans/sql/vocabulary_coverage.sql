WITH used AS (
    SELECT column_name, category FROM {language_interval_dataset}
    UNPIVOT (category FOR column_name IN (container_id, container_type, site, language_code, slot_names, component_name,
                                          component_namespace, merchant_id))
),
listed AS (SELECT column_name, category FROM {sorted_dictionaries} WHERE category IS NOT NULL),
outside AS (SELECT * FROM used ANTI JOIN listed USING (column_name, category)),
idle AS (SELECT * FROM listed ANTI JOIN used USING (column_name, category))
SELECT name AS column_name,
       (SELECT count(*) FROM listed WHERE listed.column_name = name) AS vocabulary_size,
       (SELECT count(*) FROM used WHERE used.column_name = name) AS n_rows,
       (SELECT count(*) FROM outside WHERE outside.column_name = name) AS unknown_rows,
       (SELECT count(DISTINCT category) FROM outside WHERE outside.column_name = name) AS unknown_values,
       (SELECT count(*) FROM idle WHERE idle.column_name = name) AS unused_values
FROM unnest(['container_id', 'container_type', 'site', 'language_code', 'slot_names', 'component_name',
             'component_namespace', 'merchant_id']) AS covered(name)
