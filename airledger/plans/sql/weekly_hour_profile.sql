-- uses: reports, lowest_id, records, districts
SELECT site_type, isodow(date)::INT AS weekday, hour(timestamp)::INT AS hour, count(*) AS n_records,
       count(DISTINCT station) AS n_stations, avg(aqi) AS mean_aqi, median(aqi) AS median_aqi
FROM records JOIN district_of USING (station)
GROUP BY ALL
