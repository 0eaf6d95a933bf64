SELECT frozen_placement_id, count(*) AS n,
       if(count(DISTINCT hours_interval) > 1, regr_slope(impressions, hours_interval), NULL) AS slope,
       if(count(DISTINCT hours_interval) > 1, regr_intercept(impressions, hours_interval), NULL) AS intercept
FROM {interval_dataset}
WHERE impressions IS NOT NULL AND hours_interval IS NOT NULL
GROUP BY frozen_placement_id
