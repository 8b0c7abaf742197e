-- uses: stored_files, catalog
SELECT path, status, CASE WHEN status = 'station_file' THEN station END AS station, strlen(content) AS size_bytes
FROM catalog
