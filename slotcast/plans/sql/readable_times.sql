-- Every time text of the extracts that names a real time, with that time.
SELECT text, try_strptime(text[1:19], '%Y %m %d %H:%M:%S') AS time
FROM (
    SELECT start_date AS text FROM placement_properties
    UNION SELECT end_date FROM placement_properties
    UNION SELECT metrics_hour FROM hourly_metrics
)
WHERE regexp_full_match(text, '\d{4} \d\d \d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]\d\d:\d\d)?')
  AND text[1:4] <> '0000' AND time IS NOT NULL
