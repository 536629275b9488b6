-- uses: fct_fuel_price, dim_date, dim_fuel_type, dim_station
SELECT price_key, fact.price_date, year_month, day_name, is_weekend,
       fueltype_code, fueltype_name, product_category,
       fact.station_code, station_name, brand, abn, abr_entity_name, price_per_litre_aud
FROM fct_fuel_price AS fact
JOIN dim_date USING (date_key)
JOIN dim_fuel_type USING (fueltype_key)
JOIN dim_station USING (station_key)
