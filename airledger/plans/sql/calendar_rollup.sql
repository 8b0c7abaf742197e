-- uses: reports, lowest_id, records
SELECT CASE grouping(station, year, month)
           WHEN 0 THEN 'station_month' WHEN 1 THEN 'station_year' WHEN 3 THEN 'station'
           WHEN 4 THEN 'network_month' WHEN 5 THEN 'network_year' ELSE 'network' END AS level,
       station, year, month, count(*) AS n_records, count(DISTINCT station) AS n_stations,
       avg(aqi) AS mean_aqi, min(aqi) AS min_aqi, max(aqi) AS max_aqi
FROM records
GROUP BY ROLLUP (station), ROLLUP (year, month)
HAVING n_records > 0
