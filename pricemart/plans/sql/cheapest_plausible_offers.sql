-- uses: coded_prices, station_directory
WITH folded AS (
    SELECT * REPLACE (upper(fuel_type) AS fuel_type) FROM coded_prices
), offers AS (
    SELECT *
    FROM folded
    QUALIFY row_number() OVER (PARTITION BY station_code, fuel_type
                               ORDER BY last_updated DESC, loaded_at DESC, price DESC) = 1
), plausible AS (
    SELECT fuel_type, station_code, station_name, brand, address, price, last_updated,
           median(price::DECIMAL(12, 4)) OVER (PARTITION BY fuel_type) AS median_price
    FROM offers
    JOIN station_directory USING (station_code)
    WHERE last_updated::DATE >= (SELECT max(loaded_at)::DATE FROM prices_raw) - 7
    QUALIFY price * 2 >= median_price
)
SELECT * FROM plausible QUALIFY price = min(price) OVER (PARTITION BY fuel_type)
