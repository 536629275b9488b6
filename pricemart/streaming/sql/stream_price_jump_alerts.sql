-- uses: coded_prices
WITH accepted AS (
    SELECT *
    FROM coded_prices
    QUALIFY (last_updated <= max(last_updated) OVER (
        PARTITION BY station_code, fuel_type ORDER BY loaded_at, last_updated, price DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
SELECT station_code, fuel_type, last_updated, loaded_at, price,
       lag(price) OVER series AS prev_price,
       lag(last_updated) OVER series AS prev_updated
FROM accepted
WINDOW series AS (PARTITION BY station_code, fuel_type ORDER BY last_updated)
QUALIFY abs(price - prev_price) * 10 >= prev_price
