-- uses: fct_fuel_price, dim_fuel_type, dim_station
SELECT station_key, fueltype_key, fueltype_name, station_name, brand, address, price_per_litre_aud
FROM fct_fuel_price
JOIN dim_fuel_type USING (fueltype_key)
JOIN dim_station USING (station_key)
WHERE price_date = (SELECT max(price_date) FROM fct_fuel_price)
