-- uses: reports, lowest_id, records
SELECT station, timestamp, aqi, median_aqi, mad, 0.6745 * (aqi - median_aqi) / mad AS score
FROM (
    SELECT *, median(abs(aqi - median_aqi)) OVER (PARTITION BY station, year, month) AS mad
    FROM (SELECT *, median(aqi) OVER (PARTITION BY station, year, month) AS median_aqi FROM records)
)
WHERE mad > 0 AND abs(score) > 3.5
