-- uses: reports, stored_files, catalog, lines, cells
WITH offers AS (
    SELECT 1 AS preference, 'feed' AS source, station, timestamp, aqi, reading_id FROM reports
    UNION ALL BY NAME
    SELECT 2 AS preference, 'archive' AS source, station, timestamp, aqi, path, line_no FROM file_readings
    UNION ALL BY NAME
    SELECT 3 AS preference, 'provisional' AS source, station, date_trunc('hour', ts) AS timestamp, aqi, ts
    FROM prior_records WHERE station <> '' AND isfinite(aqi)
), spellings AS (
    SELECT station,
           translate(trim(station, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling,
           station IN (SELECT station FROM stations) AS listed
    FROM (SELECT station FROM offers UNION SELECT station FROM stations WHERE station <> '')
), names AS (
    SELECT station AS reported_as,
           if(listed, station, coalesce(min(station) FILTER (listed) OVER (PARTITION BY spelling), station)) AS unified
    FROM spellings
)
SELECT unified AS station, timestamp, aqi, source, reported_as,
       (count(DISTINCT source) OVER (PARTITION BY unified, timestamp))::INT AS n_sources
FROM offers JOIN names ON reported_as = offers.station
QUALIFY row_number() OVER (
    PARTITION BY unified, timestamp ORDER BY preference, reading_id, path, line_no, ts, reported_as) = 1
