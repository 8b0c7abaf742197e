-- uses: reports, lowest_id, records
WITH means AS (
    SELECT station, year, month, avg(aqi) AS mean_aqi, easting_m, northing_m
    FROM records JOIN stations USING (station)
    GROUP BY ALL
), reached AS (
    SELECT *, unnest(range(northing_m // 2000 - 4, northing_m // 2000 + 5)) AS cell_y
    FROM (SELECT *, unnest(range(easting_m // 2000 - 4, easting_m // 2000 + 5)) AS cell_x FROM means)
)
SELECT year, month, cell_x::INT AS cell_x, cell_y::INT AS cell_y, count(*) AS n_stations,
       sum(mean_aqi / greatest(squared, 1)) / sum(1 / greatest(squared, 1)) AS aqi
FROM (
    SELECT *, (2000 * cell_x + 1000 - easting_m) ** 2 + (2000 * cell_y + 1000 - northing_m) ** 2 AS squared
    FROM reached
)
WHERE squared <= 25e6
GROUP BY ALL
