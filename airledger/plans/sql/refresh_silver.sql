-- uses: stored_files, catalog, lines, cells, lowest_line, records, daily
SELECT * FROM daily
