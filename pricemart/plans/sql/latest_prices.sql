-- uses: coded_prices
SELECT *
FROM coded_prices
QUALIFY row_number() OVER (PARTITION BY station_code, fuel_type
                           ORDER BY last_updated DESC, loaded_at DESC, price DESC) = 1
