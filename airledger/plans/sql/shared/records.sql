records AS (
    SELECT *, timestamp::DATE AS date,
           year(timestamp)::INT AS year, month(timestamp)::INT AS month, day(timestamp)::INT AS day
    FROM hours
)
