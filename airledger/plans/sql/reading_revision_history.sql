-- uses: reports
WITH marked AS (
    SELECT *, aqi IS DISTINCT FROM lag(aqi) OVER (PARTITION BY station, timestamp ORDER BY received_at, reading_id)
               AS opens
    FROM reports
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station, timestamp ORDER BY received_at, reading_id)
               AS version_no
    FROM marked
)
SELECT station, timestamp, version_no::INT AS version_no, min(aqi) AS aqi, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY station, timestamp ORDER BY version_no) AS valid_to,
       count(*) AS n_reports
FROM numbered
GROUP BY station, timestamp, version_no
