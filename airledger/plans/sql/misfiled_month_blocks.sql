-- uses: stored_files, catalog, lines
WITH sections AS (
    SELECT *, try_cast(head AS INT) AS day,
           count(*) FILTER (kind IN ('year', 'month')) OVER (PARTITION BY path ORDER BY line_no) AS section
    FROM lines
), days AS (
    SELECT *, lag(day) OVER above AS previous_day, lag(line_no) OVER above AS previous_line
    FROM sections
    WHERE kind = 'day' AND day BETWEEN 1 AND 31
    WINDOW above AS (PARTITION BY path, section ORDER BY line_no)
), blocks AS (
    SELECT *, count(*) FILTER (day < previous_day) OVER (PARTITION BY path, section ORDER BY line_no) AS block
    FROM days
)
SELECT path, line_no, station, month, day, previous_day,
       count(*) OVER (PARTITION BY path, section, block) AS n_day_lines,
       (SELECT arg_max(head, line_no) FROM lines
        WHERE path = b.path AND kind = 'other' AND line_no BETWEEN b.previous_line AND b.line_no) AS suspect_head
FROM blocks b
QUALIFY day < previous_day
