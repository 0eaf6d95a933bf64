-- Every day text of the daily metrics that names a real date, with that date.
SELECT DISTINCT metrics_day AS text, try_cast(metrics_day AS DATE) AS day
FROM placement_metrics
WHERE regexp_full_match(metrics_day, '\d{4}-\d\d-\d\d') AND metrics_day[1:4] <> '0000' AND day IS NOT NULL
