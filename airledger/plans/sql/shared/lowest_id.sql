hours AS (
    SELECT station, timestamp, arg_min(aqi, reading_id) AS aqi, min(reading_id) AS reading_id
    FROM reports
    GROUP BY ALL
)
