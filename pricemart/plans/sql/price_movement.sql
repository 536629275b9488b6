-- uses: fct_fuel_price, dim_fuel_type
WITH averages AS (
    SELECT price_date, fueltype_name,
           ((2 * sum(price_per_litre_aud * 1000)::BIGINT + count(*)) // (2 * count(*))
               * 0.001)::DECIMAL(12, 3) AS avg_price
    FROM fct_fuel_price
    JOIN dim_fuel_type USING (fueltype_key)
    GROUP BY price_date, fueltype_name
), steps AS (
    SELECT *, lag(avg_price) OVER (PARTITION BY fueltype_name ORDER BY price_date) AS prev_avg_price
    FROM averages
)
SELECT *,
       (avg_price - prev_avg_price)::DECIMAL(12, 3) AS price_movement,
       (sign(price_movement)
           * ((20000 * abs(price_movement * 1000)::BIGINT + (prev_avg_price * 1000)::BIGINT)
              // nullif(2 * (prev_avg_price * 1000)::BIGINT, 0))
           * 0.01)::DECIMAL(18, 2) AS price_movement_pct
FROM steps
