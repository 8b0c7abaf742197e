-- uses: reports, lowest_id, records
SELECT station, date, [by_hour[hour] FOR hour IN range(24)] AS hours, cardinality(by_hour)::INT AS n_values
FROM (
    SELECT station, date, map(list(hour(timestamp)), list(aqi)) AS by_hour
    FROM records
    WHERE year BETWEEN 1 AND 9999
    GROUP BY ALL
)
