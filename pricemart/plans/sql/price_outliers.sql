-- uses: market_prices
WITH centred AS (
    SELECT station_code, fuel_type, price_date, price,
           median(price::DECIMAL(12, 4)) OVER (PARTITION BY fuel_type, price_date) AS median_price
    FROM market_prices
), spread AS (
    SELECT *,
           median(abs(price - median_price)::DECIMAL(12, 4)) OVER (PARTITION BY fuel_type, price_date)
               AS median_deviation
    FROM centred
)
SELECT * FROM spread WHERE median_deviation > 0 AND abs(price - median_price) > 6 * median_deviation
