-- uses: reports, lowest_id, records, daily
WITH ratios AS (
    SELECT station, date, avg_aqi / median(avg_aqi) OVER (PARTITION BY date) AS ratio
    FROM daily
    QUALIFY median(avg_aqi) OVER (PARTITION BY date) > 0
), splits AS (
    SELECT station, date AS shift_date, count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
           avg(ratio) OVER earlier AS ratio_before, avg(ratio) OVER later AS ratio_after,
           var_pop(ratio) OVER earlier * count(*) OVER earlier + var_pop(ratio) OVER later * count(*) OVER later AS cost
    FROM ratios
    WINDOW earlier AS (PARTITION BY station ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY station ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (cost)
FROM splits
WHERE n_before >= 14 AND n_after >= 14
QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(cost, 12), shift_date) = 1
