raw_lines AS (
    SELECT path, batch_date, station, unnest(pieces) AS text, generate_subscripts(pieces, 1)::INT AS line_no
    FROM (
        SELECT *, regexp_replace(content, '^\x{FEFF}', '') AS body,
               string_split_regex(regexp_replace(body, '\r?\n$', ''), '\r?\n') AS pieces
        FROM station_files
    )
    WHERE body <> ''
),
split_lines AS (
    SELECT path, batch_date, station, line_no,
           [regexp_replace(
                replace(regexp_extract(cell, '^,"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(cell, '^,("(?:[^"]|"")*"?)?', ''),
                '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            FOR cell IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?)?[^,]*')] AS cells
    FROM raw_lines
),
headers AS (
    SELECT *, cells[1] AS head,
           list_position(
               ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october',
                'november', 'december'],
               lower(regexp_extract(head, '^([A-Za-z]+)[\s\v\x{85}\pZ]*-', 1))) AS sets_month,
           CASE WHEN lower(head) = 'year' THEN regexp_extract(cells[2], '^[0-9]+$')
                WHEN sets_month IS NOT NULL THEN regexp_extract(head, '^[^-]*-[\s\v\x{85}\pZ]*([0-9]+)$', 1)
           END AS digits,
           CASE WHEN digits <> '' THEN coalesce(try_cast(digits AS INT), -1) END AS sets_year
    FROM split_lines
),
lines AS (
    SELECT *,
           CASE WHEN head = '' THEN 'blank'
                WHEN sets_month IS NOT NULL THEN 'month'
                WHEN sets_year IS NOT NULL THEN 'year'
                WHEN NOT regexp_full_match(head, '[0-9]+') THEN 'other'
                WHEN year IS NULL OR month IS NULL THEN 'orphan'
                ELSE 'day' END AS kind,
           CASE WHEN kind = 'day' AND year BETWEEN 1 AND 9999
                THEN try(make_date(year, month, try_cast(head AS INT))) END AS date
    FROM (
        SELECT *, last_value(sets_year IGNORE NULLS) OVER above AS year,
               last_value(sets_month IGNORE NULLS) OVER above::INT AS month
        FROM headers
        WINDOW above AS (PARTITION BY path, batch_date ORDER BY line_no)
    )
)
