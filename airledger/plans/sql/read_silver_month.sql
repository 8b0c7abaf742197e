-- uses: published
SELECT station, year, month, count(*) AS n_records, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
       arg_min(timestamp, (-aqi, timestamp)) AS peak_ts
FROM published
WHERE year * 12 + month = (SELECT max(year * 12 + month) FROM published)
GROUP BY ALL
