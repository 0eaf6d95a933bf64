WITH rows AS {training_set}
SELECT 'shape' AS section, 'rows' AS item, NULL::DOUBLE AS amount, count(*) AS n FROM rows
UNION ALL SELECT 'shape', 'columns', NULL, 23
UNION ALL SELECT 'weblab', weblab, NULL, count(*) FROM rows WHERE weblab IS NOT NULL GROUP BY weblab
UNION ALL SELECT 'impressions', NULL, impressions, count(*) FROM rows WHERE impressions IS NOT NULL GROUP BY impressions
UNION ALL SELECT 'container_id_label', NULL, container_id_label, count(*) FROM rows GROUP BY container_id_label
UNION ALL SELECT 'guarantee_percentage', NULL, guarantee_percentage, count(*) FROM rows GROUP BY guarantee_percentage
UNION ALL SELECT 'control', 'rows', NULL, count(*) FROM rows WHERE weblab = 'missing'
UNION ALL
SELECT 'range', name, NULL, count(weblab)
FROM (VALUES ('<10', '-inf'::DOUBLE, 10), ('10-100', 10, 100), ('100-1000', 100, 1000), ('1000-10000', 1000, 10000),
             ('10000-100000', 10000, 100000)) AS ranges(name, low, high)
LEFT JOIN rows ON coalesce(impressions, 0) > low AND coalesce(impressions, 0) < high
GROUP BY name
