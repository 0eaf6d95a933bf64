SELECT * EXCLUDE (merchant_id, seconds_interval) FROM {filled_hours}
