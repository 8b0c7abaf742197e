-- uses: stored_files, catalog, lines, cells, lowest_line
SELECT count(*) AS n_records, count(DISTINCT station) AS n_stations FROM hours
