-- uses: reports, lowest_id, records, neighbours
SELECT station, year, month, count(*) AS n_hours, avg(aqi) AS mean_aqi, avg(local_median) AS mean_reference,
       mean_aqi / nullif(mean_reference, 0) AS bias_ratio
FROM (
    SELECT own.station, own.year, own.month, own.timestamp, own.aqi, median(other.aqi) AS local_median
    FROM records own
    JOIN neighbours USING (station)
    JOIN records other ON other.station = neighbour AND other.timestamp = own.timestamp
    GROUP BY ALL
)
GROUP BY station, year, month
