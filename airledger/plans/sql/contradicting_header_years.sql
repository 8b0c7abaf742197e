-- uses: stored_files, catalog, lines
WITH headed AS (
    SELECT *, arg_max(year, line_no) FILTER (kind = 'year') OVER above AS stated_year,
           count(*) FILTER (kind IN ('year', 'month')) OVER above AS section
    FROM lines
    WINDOW above AS (PARTITION BY path ORDER BY line_no)
)
SELECT path, line_no, station, head, year, stated_year,
       count(*) FILTER (kind = 'day') OVER (PARTITION BY path, section) AS n_day_lines
FROM headed
QUALIFY kind = 'month' AND year::BIGINT - stated_year NOT IN (0, 1)
