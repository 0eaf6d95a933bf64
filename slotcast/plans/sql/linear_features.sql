WITH rows AS (
    SELECT row_number() OVER (ORDER BY hour_line, property_line, language_code) AS row_no, wide.*, weblab, bullseye
    FROM {language_interval_dataset} AS wide
    JOIN (SELECT property_line, weblab, bullseye FROM placement_properties) USING (property_line)
),
numbers AS (
    SELECT row_no, unnest([1, 2, 3, 4, 5]) AS slot,
           unnest([guarantee_percentage, bullseye, days_interval, hours_interval, seconds_interval]) AS value
    FROM rows
),
filled AS (SELECT row_no, slot, coalesce(value, median(value) OVER (PARTITION BY slot)) AS value FROM numbers),
scaled AS (
    SELECT row_no, slot, coalesce((value - avg(value) OVER feature) / nullif(stddev_pop(value) OVER feature, 0), 0) AS z
    FROM filled WINDOW feature AS (PARTITION BY slot)
),
cells AS (
    SELECT row_no, unnest(range(10)) AS block,
           unnest([created_by_x, merchant_id, slot_names, container_type, language_code, component_name,
                   component_namespace, site, coalesce(weblab, 'missing'), container_id]) AS category
    FROM rows
),
placed AS (SELECT row_no, (4 + dense_rank() OVER (ORDER BY block, category))::INT AS place FROM cells)
SELECT hour_line, property_line, language_code, z[1] AS guarantee_z, z[2] AS bullseye_z, z[3] AS days_z,
       z[4] AS hours_z, z[5] AS seconds_z, ones, (SELECT max(place) + 1 FROM placed) AS width
FROM rows
JOIN (SELECT row_no, list(z ORDER BY slot) AS z FROM scaled GROUP BY row_no) USING (row_no)
JOIN (SELECT row_no, list(place ORDER BY place) AS ones FROM placed GROUP BY row_no) USING (row_no)
