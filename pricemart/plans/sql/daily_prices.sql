-- uses: listed_prices, listed_stations
SELECT station_code, fuel_type, price,
       round(price * 0.01, 3)::DECIMAL(12, 3) AS price_per_litre_aud,
       last_updated, brand, station_name, address, latitude, longitude,
       last_updated::DATE AS price_date
FROM listed_prices
JOIN listed_stations USING (station_code)
QUALIFY row_number() OVER (PARTITION BY station_code, fuel_type, last_updated::DATE
                           ORDER BY last_updated DESC, loaded_at DESC, price DESC) = 1
