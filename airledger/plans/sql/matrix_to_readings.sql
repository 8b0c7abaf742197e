-- uses: stored_files, catalog, lines, cells
SELECT path, line_no, timestamp, station, aqi FROM file_readings
