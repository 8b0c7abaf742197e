published AS (
    SELECT station, ts AS timestamp, aqi, year(ts)::INT AS year, month(ts)::INT AS month
    FROM prior_records
    WHERE station <> '' AND isfinite(aqi)
)
