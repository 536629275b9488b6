WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(loaded_at)), max(loaded_at), INTERVAL 1 HOUR))
               AS hour_start
    FROM prices_raw
), counted AS (
    SELECT hour_start, count(loaded_at) AS loaded_rows
    FROM hours
    LEFT JOIN prices_raw ON date_trunc('hour', loaded_at) = hour_start
    GROUP BY hour_start
), compared AS (
    SELECT *,
           avg(loaded_rows) OVER (PARTITION BY isodow(hour_start), hour(hour_start) ORDER BY hour_start
                                  ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM counted
)
SELECT *,
       CASE WHEN loaded_rows = 0 THEN 'missing'
            WHEN usual_rows IS NULL THEN 'no_history'
            WHEN loaded_rows < usual_rows / 2 THEN 'low'
            WHEN loaded_rows > usual_rows * 2 THEN 'high'
            ELSE 'normal'
       END AS status
FROM compared
