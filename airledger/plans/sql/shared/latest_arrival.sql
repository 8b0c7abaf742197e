hours AS (
    SELECT station, timestamp, arg_max(aqi, (received_at, reading_id)) AS aqi
    FROM reports
    GROUP BY ALL
)
