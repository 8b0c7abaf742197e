catalog AS (
    SELECT path, batch_date, content, station,
           CASE WHEN path <> 'kolkata/' || name THEN 'other_folder'
                WHEN name[1] IN ('_', '.') THEN 'hidden'
                WHEN NOT suffix(name, '.csv') THEN 'extension'
                WHEN NOT regexp_matches(name, '[aA][qQ][iI]_') THEN 'no_marker'
                WHEN station = '' THEN 'no_station'
                ELSE 'station_file' END AS status
    FROM (
        SELECT *, string_split(path, '/')[-1] AS name,
               regexp_replace(regexp_replace(name, '\.csv$', ''), '^aqi_', '') AS stem,
               coalesce(nullif(split_part(stem, '_kolkata', 1), ''), stem) AS station
        FROM files
    )
),
station_files AS (SELECT * FROM catalog WHERE status = 'station_file')
