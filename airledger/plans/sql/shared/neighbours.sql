neighbours AS (
    SELECT station, row_number() OVER (PARTITION BY station ORDER BY squared, neighbour)::INT AS neighbour_no,
           neighbour, sqrt(squared) AS distance_m
    FROM (
        SELECT a.station, b.station AS neighbour,
               (a.easting_m::DOUBLE - b.easting_m) ** 2 + (a.northing_m::DOUBLE - b.northing_m) ** 2 AS squared
        FROM stations a
        JOIN stations b ON b.easting_m BETWEEN a.easting_m::BIGINT - 10000 AND a.easting_m::BIGINT + 10000
        WHERE a.station <> b.station
    )
    WHERE squared <= 1e8
    QUALIFY neighbour_no <= 3
)
