-- uses: reports, lowest_id
SELECT station, lag(timestamp) OVER series + INTERVAL 1 HOUR AS gap_start, timestamp - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', lag(timestamp) OVER series, timestamp) - 1 AS missing_hours,
       lag(aqi) OVER series AS aqi_before, aqi AS aqi_after
FROM hours
WINDOW series AS (PARTITION BY station ORDER BY timestamp)
QUALIFY missing_hours >= 3
