WITH entries AS {sorted_dictionaries},
coded AS (
    SELECT row_number() OVER (ORDER BY hour_line, property_line, language_code) AS row_no, hour_line, property_line,
           coalesce(slots.code, -1)::INT AS slot_code,
           coalesce(names.code, -1)::INT AS name_code,
           coalesce(spaces.code, -1)::INT AS namespace_code
    FROM {language_interval_dataset}
    LEFT JOIN entries AS slots ON slots.column_name = 'slot_names' AND slots.category = slot_names
    LEFT JOIN entries AS names ON names.column_name = 'component_name' AND names.category = component_name
    LEFT JOIN entries AS spaces ON spaces.column_name = 'component_namespace' AND spaces.category = component_namespace
)
SELECT *,
       slot_code / nullif(max(slot_code) OVER chunk, 0) AS slot_scaled,
       name_code / nullif(max(name_code) OVER chunk, 0) AS name_scaled,
       namespace_code / nullif(max(namespace_code) OVER chunk, 0) AS namespace_scaled
FROM coded
WINDOW chunk AS (PARTITION BY ceil(row_no / 500000))
