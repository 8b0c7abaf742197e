deliveries AS (
    SELECT 'kolkata/' || file_name AS path, batch_date, modified_at, content
    FROM landing_files
    WHERE NOT contains(file_name, '/') AND suffix(lower(file_name), '.csv')
),
versions AS (
    SELECT * FROM deliveries
    UNION ALL
    SELECT path, NULL, modified_at, encode(content) FROM bronze_files
)
