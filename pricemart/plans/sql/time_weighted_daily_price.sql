-- uses: price_intervals, price_observations
WITH days AS (
    SELECT DISTINCT station_code, fuel_type, last_updated::DATE AS price_date FROM price_observations
), held AS (
    SELECT *,
           date_diff('second', greatest(valid_from, price_date), least(valid_to, price_date + 1))
               AS seconds
    FROM days
    JOIN price_intervals USING (station_code, fuel_type)
)
SELECT station_code, fuel_type, price_date,
       sum(seconds)::BIGINT AS covered_seconds,
       sum(price * seconds)::DOUBLE / sum(seconds) AS avg_price
FROM held
WHERE seconds > 0
GROUP BY station_code, fuel_type, price_date
