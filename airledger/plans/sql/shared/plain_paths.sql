named_paths AS (
    SELECT path, bool_or(batch_date IS NULL) AS is_stored,
           CASE WHEN list_has_any(string_split(path, '/'), ['', '.', '..']) OR contains(path, chr(0)) THEN 'bad_name'
                WHEN list_max([strlen(part) FOR part IN string_split(path, '/')]) > 255 OR strlen(path) > 1024
                THEN 'too_long' END AS fault
    FROM versions
    GROUP BY path
)
