-- Hours are regressed out of guarantee first; each weight then comes from a one-feature fit.
WITH rows AS (
    SELECT guarantee_percentage AS g, hours_interval AS h, impressions AS y FROM {interval_dataset}
    WHERE impressions IS NOT NULL AND hours_interval IS NOT NULL
),
apart AS (SELECT *, g - h * regr_slope(g, h) OVER () AS own FROM rows),
first_weight AS (
    SELECT if(var_pop(own) > 1e-12 * var_pop(g) AND min(g) < max(g), regr_slope(y, own), NULL) AS a
    FROM apart WHERE isfinite(own)
),
weights AS (
    SELECT any_value(a) AS a, regr_slope(y - a * g, h) AS b, regr_intercept(y - a * g, h) AS c FROM rows, first_weight
)
SELECT count(*) AS n, any_value(c) AS intercept, any_value(a) AS guarantee_weight, any_value(b) AS hours_weight,
       avg((y - c - a * g - b * h) ** 2) AS mse
FROM rows, weights
