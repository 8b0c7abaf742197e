-- uses: reports, lowest_id, records, districts
SELECT district, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS n_records,
       avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM (
    SELECT *, timestamp - to_hours(hour(timestamp) % 6 + unnest([0, 6, 12, 18])) AS window_start
    FROM records JOIN district_of USING (station)
)
GROUP BY district, window_start
