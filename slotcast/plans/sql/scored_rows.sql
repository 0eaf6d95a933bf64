SELECT * FROM prediction_log WHERE actual IS NOT NULL AND isfinite(prediction)
