cells AS (
    SELECT *, raw IN ('', 'NA', 'N/A', 'None', '-', 'nan', 'NaN') AS is_missing,
           CASE WHEN regexp_full_match(raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(raw AS DOUBLE)) THEN try_cast(raw AS DOUBLE) END AS aqi,
           date + to_hours(hour) AS timestamp
    FROM (
        SELECT path, batch_date, station, line_no, kind, date,
               unnest(cells[2:25]) AS raw, (generate_subscripts(cells[2:25], 1) - 1)::INT AS hour
        FROM lines
        WHERE kind IN ('day', 'orphan')
    )
),
file_readings AS (SELECT * FROM cells WHERE aqi IS NOT NULL AND date IS NOT NULL)
