-- uses: reports, lowest_id, neighbours
SELECT own.station, neighbour, lag_hours::INT AS lag_hours, count(*) AS n_pairs,
       CASE WHEN min(own.aqi) < max(own.aqi) AND min(other.aqi) < max(other.aqi) THEN corr(own.aqi, other.aqi) END
           AS correlation
FROM (SELECT *, unnest(range(-3, 4)) AS lag_hours FROM hours JOIN neighbours USING (station)) own
JOIN hours other ON other.station = neighbour AND other.timestamp = own.timestamp + to_hours(lag_hours)
GROUP BY own.station, neighbour, lag_hours
HAVING n_pairs >= 48
