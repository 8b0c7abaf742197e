-- uses: reports, lowest_id, records, daily, districts
SELECT district, date, count(*) AS n_stations, avg(avg_aqi) AS mean_aqi, max(avg_aqi) AS max_aqi,
       arg_min(station, (-avg_aqi, station)) AS worst_station
FROM daily JOIN district_of USING (station)
GROUP BY ALL
