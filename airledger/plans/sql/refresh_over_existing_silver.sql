-- uses: published, stored_files, catalog, lines, cells, lowest_line
-- The files under meta/ are taken to hold no readings.
WITH states AS (
    SELECT 1 AS run_no, station, timestamp FROM published
    UNION ALL
    SELECT 2, station, timestamp FROM hours
    UNION ALL
    SELECT 2, station, timestamp FROM published WHERE NOT EXISTS (FROM hours)
)
SELECT run_no, prefix, run_no = 2 AND EXISTS (FROM hours) AS replaced,
       count(station) AS n_records, count(DISTINCT station) AS n_stations,
       count(DISTINCT (station, timestamp::DATE)) FILTER (station IS NOT NULL) AS n_daily_rows,
       count(DISTINCT (station, year(timestamp), month(timestamp))) FILTER (station IS NOT NULL) AS n_partitions,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM (VALUES (1, 'meta/'), (2, 'kolkata/')) AS runs (run_no, prefix)
LEFT JOIN states USING (run_no)
GROUP BY run_no, prefix
