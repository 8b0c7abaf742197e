-- uses: reports
WITH board AS (
    SELECT station, max(timestamp) AS last_ts, first(aqi ORDER BY timestamp DESC, reading_id) AS aqi,
           max(received_at) AS last_received_at
    FROM reports
    GROUP BY station
)
SELECT station, last_ts, aqi, (SELECT arg_max(band, lower_aqi) FROM aqi_bands WHERE lower_aqi <= aqi) AS band,
       last_received_at, date_diff('hour', last_ts, max(last_ts) OVER ()) AS silent_hours
FROM board
