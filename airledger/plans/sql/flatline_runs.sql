-- uses: reports, lowest_id
SELECT station, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS n_hours, aqi
FROM (
    SELECT *, timestamp - to_hours(row_number() OVER (PARTITION BY station, aqi ORDER BY timestamp)) AS run
    FROM hours
)
GROUP BY station, aqi, run
HAVING n_hours >= 6
