-- uses: latest_offers
SELECT brand,
       count(DISTINCT station_key) AS station_count,
       count(DISTINCT fueltype_key) AS fuel_types_offered,
       ((2 * sum(price_per_litre_aud * 1000)::BIGINT + count(*)) // (2 * count(*))
           * 0.001)::DECIMAL(12, 3) AS avg_price
FROM latest_offers
GROUP BY brand
