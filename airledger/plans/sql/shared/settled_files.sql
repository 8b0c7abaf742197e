files AS (
    SELECT path, batch_date, decode(content, 'replace') AS content
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY batch_date DESC NULLS LAST) = 1
)
