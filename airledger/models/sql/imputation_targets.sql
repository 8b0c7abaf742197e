-- uses: reports, lowest_id, records
WITH marked AS (
    SELECT *, min(reading_id) OVER (PARTITION BY station, date) % 10 = 0 AS hidden,
           date_diff('hour', timestamp, lead(timestamp) OVER (PARTITION BY station ORDER BY timestamp)) - 1 AS gap
    FROM records
), targets AS (
    SELECT station, timestamp, true AS held_out, aqi AS actual_aqi FROM marked WHERE hidden
    UNION ALL
    SELECT station, timestamp + to_hours(unnest(range(1, gap + 1))), false, NULL FROM marked WHERE gap BETWEEN 7 AND 72
)
SELECT targets.*, visible.aqi AS carried_aqi
FROM targets
ASOF LEFT JOIN (FROM marked WHERE NOT hidden) visible
    ON visible.station = targets.station AND targets.timestamp > visible.timestamp
