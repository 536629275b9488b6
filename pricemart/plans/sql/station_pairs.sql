-- uses: station_directory
SELECT here.station_code, here.brand, there.station_code AS other_code, there.brand AS other_brand,
       2 * 6371.0088 * asin(sqrt(least(1,
           sin(radians(there.latitude - here.latitude) / 2) ^ 2
           + cos(radians(here.latitude)) * cos(radians(there.latitude))
           * sin(radians(there.longitude - here.longitude) / 2) ^ 2))) AS distance_km
FROM station_directory AS here
JOIN station_directory AS there ON there.station_code <> here.station_code
WHERE here.latitude IS NOT NULL AND there.latitude IS NOT NULL
