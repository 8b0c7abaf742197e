-- uses: reports, lowest_id, records, daily, neighbours
WITH RECURSIVE hot AS (
    SELECT date, station FROM daily WHERE avg_aqi >= 200
), links AS (
    SELECT station, neighbour FROM neighbours UNION SELECT neighbour, station FROM neighbours
), reached (date, station, member) AS (
    SELECT date, station, station FROM hot
    UNION
    SELECT r.date, r.station, l.neighbour
    FROM reached r JOIN links l ON l.station = r.member JOIN hot h ON h.date = r.date AND h.station = l.neighbour
)
SELECT date, station, min(member) AS cluster, count(*) AS cluster_size FROM reached GROUP BY ALL
