-- uses: reports, lowest_id, published
SELECT station, year(timestamp)::INT AS year, month(timestamp)::INT AS month,
       count(*) FILTER (a.aqi IS NULL) AS n_added, count(*) FILTER (b.aqi IS NULL) AS n_removed,
       count(*) FILTER (a.aqi <> b.aqi) AS n_changed, count(*) FILTER (a.aqi = b.aqi) AS n_same,
       nullif(max(abs(a.aqi - b.aqi)), 0) AS max_abs_change
FROM published a FULL JOIN hours b USING (station, timestamp)
GROUP BY 1, 2, 3
