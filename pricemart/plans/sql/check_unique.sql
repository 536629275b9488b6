-- uses: stage_stations, dim_station, station_coverage, fct_fuel_price
WITH checked (relation_name, column_name, repeated_value) AS (
    SELECT 'stage_stations', 'station_code', station_code FROM stage_stations
    UNION ALL SELECT 'fuel_types', 'fueltype_code', fueltype_code FROM fuel_types
    UNION ALL SELECT 'brand_entities', 'brand', brand FROM brand_entities
    UNION ALL SELECT 'dim_station', 'station_key', station_key FROM dim_station
    UNION ALL SELECT 'station_coverage', 'brand', brand FROM station_coverage
    UNION ALL SELECT 'fct_fuel_price', 'price_key', price_key FROM fct_fuel_price
)
SELECT *, count(*) AS occurrences
FROM checked
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
