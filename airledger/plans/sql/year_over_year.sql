-- uses: reports, lowest_id, records
WITH months AS (SELECT station, year, month, count(*) AS n_records, avg(aqi) AS mean_aqi FROM records GROUP BY ALL)
SELECT a.*, coalesce(b.n_records, 0) AS previous_n_records, b.mean_aqi AS previous_mean_aqi,
       a.mean_aqi / nullif(b.mean_aqi, 0) AS ratio
FROM months a LEFT JOIN months b ON (b.station, b.year, b.month) = (a.station, a.year - 1, a.month)
