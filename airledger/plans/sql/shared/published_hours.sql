hours AS (SELECT station, timestamp, aqi FROM published)
