SELECT hour_line, property_line, impressions,
       dense_rank() OVER (ORDER BY created_by_x) - 1 AS created_by_x,
       if(merchant_id IS NULL, 0, dense_rank() OVER (ORDER BY merchant_id NULLS LAST)) - 1 AS merchant_id,
       if(slot_names IS NULL, 0, dense_rank() OVER (ORDER BY slot_names NULLS LAST)) - 1 AS slot_names,
       if(container_type IS NULL, 0, dense_rank() OVER (ORDER BY container_type NULLS LAST)) - 1 AS container_type,
       if(language_code IS NULL, 0, dense_rank() OVER (ORDER BY language_code NULLS LAST)) - 1 AS language_code,
       if(component_name IS NULL, 0, dense_rank() OVER (ORDER BY component_name NULLS LAST)) - 1 AS component_name,
       if(component_namespace IS NULL, 0, dense_rank() OVER (ORDER BY component_namespace NULLS LAST)) - 1
           AS component_namespace,
       if(site IS NULL, 0, dense_rank() OVER (ORDER BY site NULLS LAST)) - 1 AS site,
       if(container_id IS NULL, 0, dense_rank() OVER (ORDER BY container_id NULLS LAST)) - 1 AS container_id,
       guarantee_percentage, days_interval, hours_interval, seconds_interval
FROM {joined_hours} JOIN content_language USING (frozen_content_id)
