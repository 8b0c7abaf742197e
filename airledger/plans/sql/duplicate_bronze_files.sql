-- uses: stored_files, catalog
SELECT path, station, min(path) OVER copies AS first_path, count(*) OVER copies AS n_copies,
       count(DISTINCT station) OVER copies AS n_stations, strlen(content) AS size_bytes
FROM station_files
WHERE content <> ''
WINDOW copies AS (PARTITION BY content)
QUALIFY n_copies > 1
