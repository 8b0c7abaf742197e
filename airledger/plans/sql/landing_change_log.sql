-- uses: deliveries
SELECT path, batch_date,
       CASE WHEN previous IS NULL THEN 'new' WHEN previous = content THEN 'unchanged' ELSE 'changed' END AS status,
       octet_length(content) AS size_bytes, octet_length(previous) AS previous_size_bytes
FROM (SELECT *, lag(content) OVER (PARTITION BY path ORDER BY batch_date NULLS FIRST) AS previous FROM versions)
WHERE batch_date IS NOT NULL
