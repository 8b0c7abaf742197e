-- uses: reports, lowest_id
WITH names AS (
    SELECT station, count(timestamp) AS n_records, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
           station IN (SELECT station FROM stations) AS listed,
           translate(trim(station, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM hours FULL JOIN stations USING (station)
    GROUP BY station
)
SELECT station, CASE WHEN NOT listed THEN 'unlisted' WHEN n_records = 0 THEN 'silent' ELSE 'active' END AS status,
       n_records, first_ts, last_ts,
       CASE WHEN NOT listed THEN min(station) FILTER (listed) OVER (PARTITION BY spelling) END AS likely_station
FROM names
