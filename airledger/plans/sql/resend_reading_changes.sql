-- uses: deliveries, every_version, catalog, lines, cells
WITH numbered AS (
    SELECT path, batch_date, station,
           row_number() OVER (PARTITION BY path ORDER BY batch_date NULLS FIRST) AS version_no
    FROM station_files
), held AS (
    SELECT n.path, version_no, timestamp, arg_min(aqi, line_no) AS aqi
    FROM numbered n JOIN file_readings r ON r.path = n.path AND r.batch_date IS NOT DISTINCT FROM n.batch_date
    GROUP BY ALL
)
SELECT path, batch_date, timestamp, station, old_aqi, new_aqi,
       CASE WHEN old_aqi IS NULL THEN 'added' WHEN new_aqi IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT path, version_no + 1 AS version_no, timestamp, aqi AS old_aqi FROM held)
FULL JOIN (SELECT path, version_no, timestamp, aqi AS new_aqi FROM held) USING (path, version_no, timestamp)
JOIN numbered USING (path, version_no)
WHERE version_no > 1 AND old_aqi IS DISTINCT FROM new_aqi
