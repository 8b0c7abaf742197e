WITH judged AS (
    SELECT reading_id, station, ts, count(*) AS n_deliveries,
           CASE WHEN coalesce(station, '') = '' THEN 'no_station' WHEN ts IS NULL THEN 'no_time'
                WHEN aqi IS NULL THEN 'no_value' WHEN NOT isfinite(aqi) THEN 'not_finite' END AS fault
    FROM readings
    GROUP BY reading_id, station, ts, aqi
)
SELECT reading_id, station, ts, coalesce(fault, 'duplicate') AS reason,
       CASE WHEN fault IS NULL THEN min(reading_id) OVER (PARTITION BY station, date_trunc('hour', ts), fault) END
           AS kept_reading_id,
       n_deliveries
FROM judged
QUALIFY fault IS NOT NULL OR kept_reading_id < reading_id
