-- uses: reports, lowest_id
WITH highs AS (
    SELECT *, date_diff('hour', lag(timestamp) OVER (PARTITION BY station ORDER BY timestamp), timestamp) AS step
    FROM hours
    WHERE aqi >= 300
)
SELECT station, min(timestamp) AS alert_start, max(timestamp) AS alert_end, count(*) AS n_high, max(aqi) AS peak_aqi,
       arg_min(timestamp, (-aqi, timestamp)) AS peak_ts
FROM (SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY station ORDER BY timestamp) AS alert FROM highs)
GROUP BY station, alert
