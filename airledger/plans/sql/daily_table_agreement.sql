-- uses: published
WITH hourly_side AS (
    SELECT station, timestamp::DATE AS date, sum(round(aqi * 1e6)::HUGEINT) AS total,
           min(aqi) AS low, max(aqi) AS high, count(*) AS n
    FROM published
    GROUP BY ALL
), compared AS (
    SELECT date, n, obs_count,
           avg_aqi = (sign(total) * ((abs(total) + 5000 * n) // (10000 * n)))::DOUBLE / 100
               AND min_aqi = low AND max_aqi = high AND obs_count = n AS agrees
    FROM hourly_side FULL JOIN prior_daily USING (station, date)
)
SELECT year(date)::INT AS year, month(date)::INT AS month,
       count(*) FILTER (agrees) AS n_agreeing, count(*) FILTER (NOT agrees) AS n_differing,
       count(*) FILTER (obs_count IS NULL) AS n_missing_daily, count(*) FILTER (n IS NULL) AS n_without_records
FROM compared
GROUP BY ALL
