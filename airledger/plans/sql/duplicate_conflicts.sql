-- uses: reports
SELECT station, timestamp, count(*) AS n_reports, count(DISTINCT aqi) AS n_values,
       min(aqi) AS min_aqi, max(aqi) AS max_aqi, arg_min(aqi, reading_id) AS kept_aqi,
       arg_max(aqi, (received_at, reading_id)) AS latest_aqi
FROM reports
GROUP BY ALL
HAVING n_values > 1
