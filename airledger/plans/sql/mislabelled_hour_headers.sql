-- uses: stored_files, catalog, lines
SELECT path, line_no, station, year, month, count(*)::INT AS n_wrong_labels,
       min(hour)::INT AS first_wrong_hour, arg_min(label, hour) AS first_wrong_label
FROM (
    SELECT *, unnest(cells[2:25]) AS label, generate_subscripts(cells[2:25], 1) - 1 AS hour
    FROM lines
    WHERE kind = 'month'
)
WHERE label <> '' AND regexp_replace(label, '(:00){1,2}$', '') NOT IN (hour::TEXT, lpad(hour::TEXT, 2, '0'))
GROUP BY path, line_no, station, year, month
