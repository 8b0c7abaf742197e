reports AS (
    SELECT DISTINCT reading_id, station, date_trunc('hour', ts) AS timestamp, aqi, received_at
    FROM readings
    WHERE station <> '' AND ts IS NOT NULL AND isfinite(aqi)
)
