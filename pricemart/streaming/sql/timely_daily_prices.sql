-- uses: listed_prices
SELECT station_code, fuel_type, last_updated::DATE AS price_date,
       round(price * 0.01, 3)::DECIMAL(12, 3) AS price_per_litre_aud
FROM listed_prices
WHERE last_updated::DATE >= loaded_at::DATE - 2
QUALIFY row_number() OVER (PARTITION BY station_code, fuel_type, last_updated::DATE
                           ORDER BY last_updated DESC, loaded_at DESC, price DESC) = 1
