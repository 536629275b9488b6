-- uses: market_prices
WITH rises AS (
    SELECT station_code, fuel_type, price_date AS start_date
    FROM market_prices
    QUALIFY price >= 1.05 * lag(price) OVER (PARTITION BY station_code, fuel_type ORDER BY price_date)
), cycles AS (
    SELECT *, lead(start_date) OVER (PARTITION BY station_code, fuel_type ORDER BY start_date) AS next_date
    FROM rises
)
SELECT station_code, fuel_type, start_date,
       (next_date - start_date)::INTEGER AS length_days,
       count(*) AS priced_days,
       max(price) AS peak_price,
       min(price) AS trough_price,
       first(price_date ORDER BY price, price_date) AS trough_date
FROM cycles
JOIN market_prices USING (station_code, fuel_type)
WHERE price_date >= start_date AND (price_date < next_date OR next_date IS NULL)
GROUP BY ALL
