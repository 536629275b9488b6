-- uses: station_pairs
SELECT station_code,
       row_number() OVER (PARTITION BY station_code ORDER BY distance_km, other_code)::INTEGER AS position,
       other_code AS rival_code, other_brand AS rival_brand, distance_km
FROM station_pairs
WHERE (lower(brand) = lower(other_brand)) IS NOT TRUE
QUALIFY position <= 3
