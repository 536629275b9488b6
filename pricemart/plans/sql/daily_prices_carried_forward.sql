-- uses: market_prices, dim_date
SELECT station_code, fuel_type, dim_date.price_date,
       arg_max(price_per_litre_aud, known.price_date) AS price_per_litre_aud,
       max(known.price_date) AS observed_date,
       (dim_date.price_date - max(known.price_date))::INTEGER AS age_days
FROM market_prices AS known
JOIN dim_date ON dim_date.price_date >= known.price_date
GROUP BY station_code, fuel_type, dim_date.price_date
