daily AS (
    -- Whole millionths keep the mean exact; adding half the divisor rounds it away from zero.
    SELECT station, date, year, month, day,
           (sign(total) * ((abs(total) + 5000 * obs_count) // (10000 * obs_count)))::DOUBLE / 100 AS avg_aqi,
           min_aqi, max_aqi, obs_count
    FROM (
        SELECT station, date, year, month, day, sum(round(aqi * 1e6)::HUGEINT) AS total,
               min(aqi) AS min_aqi, max(aqi) AS max_aqi, count(*) AS obs_count
        FROM records
        GROUP BY ALL
    )
)
