-- uses: stored_files, catalog, lines, cells, lowest_line
SELECT path, station,
       (SELECT count(*) FROM lines WHERE path = f.path) AS n_lines,
       (SELECT count(*) FROM cells WHERE path = f.path) AS n_cells,
       (SELECT count(*) FROM cells WHERE path = f.path AND is_missing) AS n_missing,
       (SELECT count(*) FROM file_readings WHERE path = f.path) AS n_readings,
       (SELECT count(*) FROM cells WHERE path = f.path AND NOT is_missing AND (date IS NULL OR aqi IS NULL))
           AS n_rejected,
       (SELECT count(*) FROM hours WHERE path = f.path) AS n_kept,
       (SELECT min(timestamp) FROM file_readings WHERE path = f.path) AS first_ts,
       (SELECT max(timestamp) FROM file_readings WHERE path = f.path) AS last_ts
FROM station_files f
