-- uses: reports, lowest_id
SELECT station, timestamp, aqi, false AS is_filled FROM hours
UNION ALL
SELECT station, timestamp + to_hours(step), aqi + (next_aqi - aqi) * step / span, true
FROM (
    SELECT *, unnest(range(1, span)) AS step
    FROM (
        SELECT *, lead(aqi) OVER series AS next_aqi, date_diff('hour', timestamp, lead(timestamp) OVER series) AS span
        FROM hours
        WINDOW series AS (PARTITION BY station ORDER BY timestamp)
    )
    WHERE span <= 7
)
