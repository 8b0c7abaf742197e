-- uses: neighbours
SELECT * FROM neighbours
