-- uses: stage_stations
SELECT station_code, station_name, brand, address, latitude, longitude
FROM stage_stations
WHERE station_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_code
    ORDER BY loaded_at DESC,
             station_name DESC NULLS LAST, brand DESC NULLS LAST, address DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
