-- uses: reports, lowest_id, records, daily
WITH names AS (
    SELECT station, min(load_no) AS first_load
    FROM (
        SELECT station, 1 AS load_no FROM stations
        UNION ALL
        SELECT station, if(received_at < '2024-01-01', 1, 2) FROM reports
    )
    GROUP BY station
), members AS (
    SELECT row_number() OVER (ORDER BY first_load, n.station) AS station_key, n.station, first_load,
           s.station IS NOT NULL AS is_listed,
           coalesce(district, 'unknown') AS district, coalesce(site_type, 'unknown') AS site_type
    FROM names n LEFT JOIN stations s ON s.station = n.station
)
SELECT members.*, date, isodow(date)::INT AS weekday, obs_count, avg_aqi, band
FROM members JOIN daily USING (station) ASOF LEFT JOIN aqi_bands ON avg_aqi >= lower_aqi
