-- uses: stored_files, catalog, lines, cells
SELECT path, line_no, hour, station, raw,
       CASE WHEN kind = 'orphan' THEN 'no_header' WHEN date IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason
FROM cells
WHERE NOT is_missing AND (date IS NULL OR aqi IS NULL)
