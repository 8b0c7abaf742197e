SELECT station, aqi, sum(count(*)) OVER (PARTITION BY station)::BIGINT AS n_rows, count(*) AS approx_count
FROM readings
WHERE station <> '' AND isfinite(aqi)
GROUP BY station, aqi
QUALIFY approx_count * 50 >= n_rows
