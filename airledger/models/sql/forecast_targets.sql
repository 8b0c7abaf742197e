-- uses: reports, lowest_id
SELECT later.station, later.timestamp, later.aqi AS actual_aqi, earlier.aqi AS naive_aqi
FROM hours later
JOIN hours earlier ON earlier.station = later.station AND earlier.timestamp = later.timestamp - INTERVAL 24 HOURS
WHERE later.timestamp >= TIMESTAMP '2024-07-01'
