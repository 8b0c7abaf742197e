SELECT station, year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS n_reports,
       count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 86400) AS n_late,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_delay_s,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay_s,
       max(delay) AS max_delay_s
FROM (
    SELECT DISTINCT reading_id, station, ts, floor((epoch_us(received_at) - epoch_us(ts)) / 1e6)::BIGINT AS delay
    FROM readings
    WHERE station <> '' AND ts IS NOT NULL
)
GROUP BY 1, 2, 3
