-- uses: deliveries, plain_paths
SELECT p.path, coalesce(p.fault, CASE WHEN count(below.path) > 0 THEN 'is_folder' END) AS reason,
       count(below.path) AS n_below
FROM named_paths p LEFT JOIN named_paths below ON below.fault IS NULL AND starts_with(below.path, p.path || '/')
GROUP BY p.path, p.fault
