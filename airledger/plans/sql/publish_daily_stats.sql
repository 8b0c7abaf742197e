-- uses: reports, lowest_id, records, daily
SELECT * FROM daily
