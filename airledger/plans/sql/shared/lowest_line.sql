hours AS (
    SELECT station, timestamp, aqi, path, line_no
    FROM file_readings
    QUALIFY row_number() OVER (PARTITION BY station, timestamp ORDER BY path, line_no) = 1
)
