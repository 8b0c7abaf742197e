-- uses: reports, lowest_id, records, daily
SELECT station, count(*) AS n_pairs, count(*) FILTER (slope > 0) AS n_rising, count(*) FILTER (slope < 0) AS n_falling,
       list(slope ORDER BY slope)[(count(*) + 1) // 2] AS slope_per_year
FROM (
    SELECT a.station, (b.avg_aqi - a.avg_aqi) / (b.year - a.year) AS slope
    FROM daily a JOIN daily b ON b.station = a.station AND b.month = a.month AND b.year > a.year
)
GROUP BY station
