-- uses: stored_files, catalog, lines, cells
SELECT path, f.station,
       CASE WHEN count(*) FILTER (kind <> 'blank') = 0 THEN 'empty'
            WHEN bool_or(prefix(head, '<')) THEN 'markup'
            WHEN bool_or(regexp_matches(text, '^[0-9]+[;\t]')) THEN 'wrong_delimiter'
            WHEN NOT bool_or(kind IN ('day', 'orphan')) THEN 'no_day_lines'
            WHEN NOT bool_or(kind = 'day') THEN 'no_header'
            WHEN count(date) = 0 THEN 'bad_dates'
            ELSE 'no_values' END AS cause,
       count(line_no) AS n_lines
FROM station_files f
LEFT JOIN lines USING (path)
LEFT JOIN raw_lines USING (path, line_no)
WHERE path NOT IN (SELECT path FROM file_readings)
GROUP BY path, f.station
