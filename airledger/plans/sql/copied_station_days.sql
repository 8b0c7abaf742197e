-- uses: reports, lowest_id, records
SELECT station, date, first(station) OVER copies AS first_station, first(date) OVER copies AS first_date,
       count(*) OVER copies AS n_copies, count(DISTINCT station) OVER (PARTITION BY profile) AS n_stations
FROM (
    SELECT station, date, list(aqi ORDER BY timestamp) AS profile
    FROM records
    GROUP BY ALL
    HAVING count(*) = 24 AND min(aqi) < max(aqi)
)
WINDOW copies AS (PARTITION BY profile ORDER BY date, station ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY n_copies > 1
