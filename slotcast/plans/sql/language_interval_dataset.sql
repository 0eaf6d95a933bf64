SELECT hours.* EXCLUDE (seconds_interval), coalesce(language_code, 'unknown_flag') AS language_code, seconds_interval
FROM {filled_hours} AS hours
JOIN content_language USING (frozen_content_id)
