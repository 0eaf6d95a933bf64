WITH numbered AS (SELECT *, row_number() OVER (ORDER BY metric_line, property_line) AS row_no FROM {joined_metrics}),
     seen AS (SELECT *, min(row_no) OVER (PARTITION BY container_id) AS first_row FROM numbered)
SELECT metric_line, property_line, extract_name, frozen_placement_id, metrics_day, impressions, site, language,
       slot_names, container_id, container_type, customer_targeting, weblab, start_date,
       dense_rank() OVER (ORDER BY first_row) AS container_id_label,
       frozen_content_id, creative_id, guarantee_percentage, component_name, component_namespace,
       component_display_name, intent, objective
FROM seen
