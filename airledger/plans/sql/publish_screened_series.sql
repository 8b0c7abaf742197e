-- uses: reports, lowest_id
WITH marked AS (
    SELECT *, aqi <= 0 OR aqi > 500 AS out_of_range,
           timestamp - to_hours(row_number() OVER (PARTITION BY station, aqi ORDER BY timestamp)) AS run
    FROM hours
), flagged AS (
    SELECT own.station, own.timestamp::DATE AS date, own.aqi,
           CASE WHEN own.out_of_range THEN 'range'
                WHEN count(*) OVER (PARTITION BY own.station, own.aqi, own.run) >= 6 THEN 'stuck'
                WHEN NOT a.out_of_range AND NOT b.out_of_range AND own.aqi > 2 * greatest(a.aqi, b.aqi) THEN 'spike'
                ELSE 'ok' END AS flag
    FROM marked own
    LEFT JOIN marked a ON a.station = own.station AND a.timestamp = own.timestamp - INTERVAL 1 HOUR
    LEFT JOIN marked b ON b.station = own.station AND b.timestamp = own.timestamp + INTERVAL 1 HOUR
), counted AS (
    SELECT station, date, count(*) FILTER (flag = 'range') AS n_range, count(*) FILTER (flag = 'stuck') AS n_stuck,
           count(*) FILTER (flag = 'spike') AS n_spike, count(*) FILTER (flag = 'ok') AS n_ok,
           list(aqi) FILTER (flag = 'ok') AS accepted
    FROM flagged
    GROUP BY ALL
)
SELECT * EXCLUDE (accepted),
       if(n_ok >= 18, ((list_sum([round(x * 1e6)::HUGEINT FOR x IN accepted]) + 5000 * n_ok) // (10000 * n_ok))::DOUBLE
           / 100, NULL) AS avg_aqi,
       if(n_ok >= 18, list_min(accepted), NULL) AS min_aqi, if(n_ok >= 18, list_max(accepted), NULL) AS max_aqi
FROM counted
