WITH tokens AS (SELECT ['', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'null', 'NULL'] AS nulls)
SELECT rows.* REPLACE (
    if(extract_name IN nulls, NULL, extract_name) AS extract_name,
    if(metrics_day IN nulls, NULL, metrics_day) AS metrics_day,
    if(site IN nulls, NULL, site) AS site,
    if(language IN nulls, NULL, language) AS language,
    if(slot_names IN nulls, NULL, slot_names) AS slot_names,
    if(container_id IN nulls, NULL, container_id) AS container_id,
    if(container_type IN nulls, NULL, container_type) AS container_type,
    if(customer_targeting IN nulls, NULL, customer_targeting) AS customer_targeting,
    if(weblab IN nulls, NULL, weblab) AS weblab,
    if(start_date IN nulls, NULL, start_date) AS start_date,
    if(component_name IN nulls, NULL, component_name) AS component_name,
    if(component_namespace IN nulls, NULL, component_namespace) AS component_namespace,
    if(component_display_name IN nulls, NULL, component_display_name) AS component_display_name,
    if(intent IN nulls, NULL, intent) AS intent,
    if(objective IN nulls, NULL, objective) AS objective
)
FROM {training_set} AS rows, tokens
