SELECT property_line, starts.time AS start_time, ends.time AS end_time,
       (start_date IS NOT NULL AND starts.time IS NULL) OR (end_date IS NOT NULL AND ends.time IS NULL) AS unreadable
FROM placement_properties
LEFT JOIN {readable_times} AS starts ON starts.text = start_date
LEFT JOIN {readable_times} AS ends ON ends.text = end_date
