-- uses: stored_files, catalog, lines, cells, lowest_line
SELECT station, timestamp, n_readings, min_aqi, max_aqi, aqi AS kept_aqi, path AS kept_path, line_no AS kept_line_no
FROM (
    SELECT station, timestamp, count(*) AS n_readings, min(aqi) AS min_aqi, max(aqi) AS max_aqi
    FROM file_readings
    GROUP BY ALL
)
JOIN hours USING (station, timestamp)
WHERE min_aqi < max_aqi
