district_of AS (
    SELECT station, coalesce(district, 'unknown') AS district, coalesce(site_type, 'unknown') AS site_type
    FROM (SELECT DISTINCT station FROM records) LEFT JOIN stations USING (station)
)
