SELECT hour_line, property_line, 1::DOUBLE AS bias, guarantee_percentage AS x, hours_interval AS y,
       x * x AS xx, x * y AS xy, y * y AS yy
FROM {interval_dataset}
