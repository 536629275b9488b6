-- uses: coded_prices
SELECT station_code, fuel_type, last_updated,
       last(price ORDER BY loaded_at, price) AS price,
       min(loaded_at) AS first_loaded_at,
       count(*) AS copies,
       count(DISTINCT price) AS distinct_prices
FROM coded_prices
GROUP BY station_code, fuel_type, last_updated
