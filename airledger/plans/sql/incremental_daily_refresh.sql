-- uses: reports, lowest_id, records, daily
WITH early_hours AS (
    SELECT station, timestamp, arg_min(aqi, reading_id) AS aqi
    FROM reports
    WHERE received_at < TIMESTAMP '2024-12-24'
    GROUP BY ALL
), early_days AS (
    SELECT station, timestamp::DATE AS date, sum(round(aqi * 1e6)::HUGEINT) AS total,
           min(aqi) AS low, max(aqi) AS high, count(*) AS n
    FROM early_hours
    GROUP BY ALL
)
SELECT daily.*,
       CASE WHEN n IS NULL THEN 'new'
            WHEN (avg_aqi, min_aqi, max_aqi, obs_count)
               = ((sign(total) * ((abs(total) + 5000 * n) // (10000 * n)))::DOUBLE / 100, low, high, n) THEN 'same'
            ELSE 'changed' END AS status
FROM daily LEFT JOIN early_days USING (station, date)
