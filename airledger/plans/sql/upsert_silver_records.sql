-- uses: reports, latest_arrival, published
SELECT station, timestamp, coalesce(hours.aqi, published.aqi) AS aqi, timestamp::DATE AS date,
       year(timestamp)::INT AS year, month(timestamp)::INT AS month, day(timestamp)::INT AS day
FROM published FULL JOIN hours USING (station, timestamp)
