-- uses: reports, lowest_id
SELECT station, timestamp, aqi, count(*) OVER eight::INT AS n_8h, avg(aqi) OVER eight AS mean_8h,
       count(*) OVER whole_day::INT AS n_24h, avg(aqi) OVER whole_day AS mean_24h, max(aqi) OVER whole_day AS max_24h
FROM hours
WINDOW eight AS (PARTITION BY station ORDER BY timestamp RANGE INTERVAL 7 HOURS PRECEDING),
       whole_day AS (PARTITION BY station ORDER BY timestamp RANGE INTERVAL 23 HOURS PRECEDING)
