-- uses: deliveries, every_version, catalog, lines, cells
WITH RECURSIVE dated AS (
    SELECT v.path, v.batch_date, sha256(v.content) AS digest, coalesce(dates, []) AS dates,
           count(v.batch_date) OVER (PARTITION BY v.path ORDER BY v.batch_date NULLS FIRST) AS step
    FROM versions v
    LEFT JOIN (SELECT path, batch_date, list(DISTINCT date) AS dates FROM file_readings GROUP BY ALL) r
        ON r.path = v.path AND r.batch_date IS NOT DISTINCT FROM v.batch_date
), replay AS (
    SELECT path, 0::BIGINT AS step, coalesce(dates, []) AS kept, digest AS kept_digest,
           0::BIGINT AS n_days_before, 0::BIGINT AS n_days_lost
    FROM (SELECT DISTINCT path FROM deliveries) LEFT JOIN (FROM dated WHERE step = 0) USING (path)
    UNION ALL
    SELECT d.path, d.step, if(list_has_all(dates, kept), dates, kept),
           if(list_has_all(dates, kept), digest, kept_digest), len(kept), len(kept) - len(list_intersect(kept, dates))
    FROM replay r JOIN dated d ON d.path = r.path AND d.step = r.step + 1
)
SELECT path, batch_date, if(n_days_lost > 0, 'held', 'stored') AS status, len(dates) AS n_days, n_days_before,
       n_days_lost, arg_max(kept_digest, step) OVER (PARTITION BY path) AS bronze_sha256
FROM replay JOIN dated USING (path, step)
WHERE step > 0
