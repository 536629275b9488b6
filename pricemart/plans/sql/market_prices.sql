-- uses: daily_prices, station_directory
SELECT station_code, fuel_type, price_date, price, price_per_litre_aud,
       place.brand, place.postcode, place.latitude, place.longitude
FROM daily_prices
JOIN station_directory AS place USING (station_code)
WHERE fuel_type <> ''
