-- uses: market_prices
WITH steps AS (
    SELECT station_code, fuel_type, price_date, price_per_litre_aud,
           lag(price_date) OVER series AS prev_date,
           lag(price_per_litre_aud) OVER series AS prev_price
    FROM market_prices
    WINDOW series AS (PARTITION BY station_code, fuel_type ORDER BY price_date)
)
SELECT *,
       (price_per_litre_aud - prev_price)::DECIMAL(12, 3) AS price_movement,
       (sign(price_movement)
           * ((20000 * abs(price_movement * 1000)::BIGINT + (prev_price * 1000)::BIGINT)
              // nullif(2 * (prev_price * 1000)::BIGINT, 0))
           * 0.01)::DECIMAL(18, 2) AS price_movement_pct
FROM steps
