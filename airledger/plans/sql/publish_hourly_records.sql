-- uses: reports, lowest_id, records
SELECT station, timestamp, aqi, date, year, month, day FROM records
