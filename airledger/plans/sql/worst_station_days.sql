-- uses: reports, lowest_id, records, daily
WITH placed AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY avg_aqi DESC, station) AS place FROM daily)
SELECT today.date, today.place, today.station, today.avg_aqi, today.obs_count, eve.place AS previous_place
FROM placed today LEFT JOIN placed eve ON eve.station = today.station AND eve.date = today.date - 1
WHERE today.place <= 10
