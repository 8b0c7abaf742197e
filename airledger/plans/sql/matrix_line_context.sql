-- uses: stored_files, catalog, lines
SELECT path, line_no, kind, year, month FROM lines
