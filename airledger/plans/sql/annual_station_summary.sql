-- uses: reports, lowest_id, records, daily
SELECT station, year, count(*) AS n_days, avg(avg_aqi) AS mean_aqi,
       quantile_cont(avg_aqi, 0.5) AS p50_aqi, quantile_cont(avg_aqi, 0.98) AS p98_aqi, max(avg_aqi) AS max_aqi,
       count(*) FILTER (avg_aqi >= 200) AS n_high_days,
       rank() OVER (PARTITION BY year ORDER BY count(*) FILTER (avg_aqi >= 200) DESC) AS high_days_rank
FROM daily
GROUP BY station, year
