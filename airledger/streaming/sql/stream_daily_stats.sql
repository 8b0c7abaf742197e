-- uses: reports, latest_arrival, records, daily
SELECT * FROM daily
