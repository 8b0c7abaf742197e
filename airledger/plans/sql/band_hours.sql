-- uses: reports, lowest_id, records
SELECT station, year, month, band, count(*) AS n_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY station, year, month) AS share
FROM records ASOF LEFT JOIN aqi_bands ON aqi >= lower_aqi
GROUP BY station, year, month, band
