-- uses: reports, lowest_id, records, daily
WITH months AS (
    SELECT station, unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS start
    FROM daily
    GROUP BY station
)
SELECT m.station, year(start)::INT AS year, month(start)::INT AS month,
       coalesce(sum(obs_count), 0)::BIGINT AS n_records, (24 * day(last_day(start)))::INT AS expected_hours,
       n_records / expected_hours AS coverage,
       count(date)::INT AS n_days, count(*) FILTER (obs_count = 24)::INT AS n_full_days
FROM months m LEFT JOIN daily d ON d.station = m.station AND date_trunc('month', date) = start
GROUP BY m.station, start
