WITH sites AS (
    SELECT DISTINCT ON (frozen_placement_id) frozen_placement_id, site FROM placement_properties ORDER BY property_line
),
rows AS (
    SELECT run_name, coalesce(site, 'missing') AS site, actual, predicted
    FROM {classified_rows} LEFT JOIN sites USING (frozen_placement_id)
)
SELECT run_name, site, count(*) AS n, avg((predicted = actual)::INT) AS accuracy,
       avg((predicted > actual)::INT) AS over_share,
       list_max(map_values(histogram(actual))) / count(*) AS majority_share
FROM rows
GROUP BY run_name, site
