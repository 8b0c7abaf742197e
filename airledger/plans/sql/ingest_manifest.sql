-- uses: deliveries
SELECT batch_date,
       count(path) OVER (PARTITION BY batch_date ORDER BY path) AS file_no,
       path, octet_length(content) AS size_bytes,
       count(path) OVER (PARTITION BY batch_date) AS batch_files
FROM (SELECT DISTINCT batch_date FROM landing_files)
LEFT JOIN deliveries USING (batch_date)
