-- uses: market_prices
SELECT postcode, fuel_type, price_date, station_code, brand, price_per_litre_aud,
       rank() OVER (PARTITION BY postcode, fuel_type, price_date ORDER BY price_per_litre_aud)::INTEGER
           AS price_rank
FROM market_prices
WHERE postcode IS NOT NULL
QUALIFY price_rank <= 3
