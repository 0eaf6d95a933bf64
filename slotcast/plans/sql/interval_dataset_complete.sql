SELECT * FROM (SELECT * EXCLUDE (merchant_id, seconds_interval) FROM {joined_hours}) WHERE COLUMNS(*) IS NOT NULL
