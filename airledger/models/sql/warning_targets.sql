-- uses: reports, lowest_id, records, daily
SELECT today.station, today.date, today.avg_aqi >= 200 AS is_high, eve.avg_aqi >= 200 AS was_high
FROM daily today JOIN daily eve ON eve.station = today.station AND eve.date = today.date - 1
WHERE today.date >= DATE '2024-07-01'
