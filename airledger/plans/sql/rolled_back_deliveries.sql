-- uses: deliveries
SELECT path, batch_date,
       CASE WHEN content = '' THEN 'emptied'
            WHEN copy_no > 1 THEN 'restored'
            WHEN previous.batch_date IS NOT NULL AND modified_at < previous.modified_at THEN 'older_copy' END AS sign,
       octet_length(content) AS size_bytes, octet_length(previous.content) AS previous_size_bytes
FROM (
    SELECT *, lag(versions) OVER (PARTITION BY path ORDER BY batch_date NULLS FIRST) AS previous,
           row_number() OVER (PARTITION BY path, content ORDER BY batch_date NULLS FIRST) AS copy_no
    FROM versions
)
WHERE content <> previous.content AND sign IS NOT NULL
