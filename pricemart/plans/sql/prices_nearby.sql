-- uses: usable_nearby_requests, station_directory, current_prices
WITH measured AS (
    SELECT request.*, station_code, station_name, brand, price, last_updated,
           2 * 6371.0088 * asin(sqrt(least(1,
               sin(radians(station.latitude - request.latitude) / 2) ^ 2
               + cos(radians(request.latitude)) * cos(radians(station.latitude))
               * sin(radians(station.longitude - request.longitude) / 2) ^ 2))) AS distance_km
    FROM usable_nearby_requests AS request
    JOIN current_prices USING (fuel_type)
    JOIN station_directory AS station USING (station_code)
    WHERE station.latitude IS NOT NULL
)
SELECT request_id, station_code,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY direction * if(sortby = 'distance', distance_km, price), station_code
       )::INTEGER AS position,
       station_name, brand, price, last_updated, distance_km
FROM measured
WHERE distance_km <= radius
