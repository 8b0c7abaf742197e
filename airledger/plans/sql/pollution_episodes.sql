-- uses: reports, lowest_id, records, daily
SELECT station, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, avg(avg_aqi) AS mean_aqi,
       max(avg_aqi) AS peak_aqi, arg_min(date, (-avg_aqi, date)) AS peak_date
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY station ORDER BY date)::INT AS run
    FROM daily
    WHERE avg_aqi >= 200
)
GROUP BY station, run
HAVING n_days >= 3
