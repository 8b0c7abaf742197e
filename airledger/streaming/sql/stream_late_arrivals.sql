-- uses: reports
SELECT reading_id, station, timestamp, aqi, received_at, date_diff('hour', timestamp, max(timestamp) OVER earlier)
           AS hours_behind
FROM reports
WINDOW earlier AS (PARTITION BY station ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY hours_behind > 24
