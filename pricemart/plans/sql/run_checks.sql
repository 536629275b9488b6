-- uses: check_unique, dim_date, daily_price_summary, price_movement, cheapest_station
WITH counted (relation_name, column_name, check_type, failures) AS (
    SELECT 'stage_stations', 'station_code', 'not_null', count(*)
    FROM stage_stations WHERE station_code IS NULL
    UNION ALL SELECT 'stage_prices', 'station_code', 'not_null', count(*)
    FROM stage_prices WHERE station_code IS NULL
    UNION ALL SELECT 'stage_prices', 'fuel_type', 'not_null', count(*)
    FROM stage_prices WHERE fuel_type IS NULL
    UNION ALL SELECT 'stage_prices', 'price', 'not_null', count(*)
    FROM stage_prices WHERE price IS NULL
    UNION ALL SELECT 'stage_prices', 'last_updated', 'not_null', count(*)
    FROM stage_prices WHERE last_updated IS NULL
    UNION ALL SELECT 'fuel_types', 'fueltype_code', 'not_null', count(*)
    FROM fuel_types WHERE fueltype_code IS NULL
    UNION ALL SELECT 'dim_fuel_type', 'fueltype_code', 'not_null', count(*)
    FROM dim_fuel_type WHERE fueltype_code IS NULL
    UNION ALL SELECT 'brand_entities', 'brand', 'not_null', count(*)
    FROM brand_entities WHERE brand IS NULL
    UNION ALL SELECT 'brand_entities', 'is_verified_via_live_abr_api', 'not_null', count(*)
    FROM brand_entities WHERE is_verified_via_live_abr_api IS NULL
    UNION ALL SELECT 'station_entity', 'station_code', 'not_null', count(*)
    FROM station_entity WHERE station_code IS NULL
    UNION ALL SELECT 'station_entity', 'abr_match_confidence', 'not_null', count(*)
    FROM station_entity WHERE abr_match_confidence IS NULL
    UNION ALL SELECT 'dim_station', 'station_key', 'not_null', count(*)
    FROM dim_station WHERE station_key IS NULL
    UNION ALL SELECT 'dim_station', 'station_code', 'not_null', count(*)
    FROM dim_station WHERE station_code IS NULL
    UNION ALL SELECT 'dim_station', 'abr_match_confidence', 'not_null', count(*)
    FROM dim_station WHERE abr_match_confidence IS NULL
    UNION ALL SELECT 'fct_fuel_price', 'station_key', 'not_null', count(*)
    FROM fct_fuel_price WHERE station_key IS NULL
    UNION ALL SELECT 'fct_fuel_price', 'fueltype_key', 'not_null', count(*)
    FROM fct_fuel_price WHERE fueltype_key IS NULL
    UNION ALL SELECT 'fct_fuel_price', 'date_key', 'not_null', count(*)
    FROM fct_fuel_price WHERE date_key IS NULL
    UNION ALL SELECT 'fct_fuel_price', 'price_per_litre_aud', 'not_null', count(*)
    FROM fct_fuel_price WHERE price_per_litre_aud IS NULL
    UNION ALL SELECT 'daily_price_summary', 'price_date', 'not_null', count(*)
    FROM daily_price_summary WHERE price_date IS NULL
    UNION ALL SELECT 'daily_price_summary', 'fueltype_name', 'not_null', count(*)
    FROM daily_price_summary WHERE fueltype_name IS NULL
    UNION ALL SELECT 'daily_price_summary', 'brand', 'not_null', count(*)
    FROM daily_price_summary WHERE brand IS NULL
    UNION ALL SELECT 'daily_price_summary', 'avg_price', 'not_null', count(*)
    FROM daily_price_summary WHERE avg_price IS NULL
    UNION ALL SELECT 'price_movement', 'price_date', 'not_null', count(*)
    FROM price_movement WHERE price_date IS NULL
    UNION ALL SELECT 'price_movement', 'fueltype_name', 'not_null', count(*)
    FROM price_movement WHERE fueltype_name IS NULL
    UNION ALL SELECT 'price_movement', 'avg_price', 'not_null', count(*)
    FROM price_movement WHERE avg_price IS NULL
    UNION ALL SELECT 'station_coverage', 'brand', 'not_null', count(*)
    FROM station_coverage WHERE brand IS NULL
    UNION ALL SELECT 'station_coverage', 'station_count', 'not_null', count(*)
    FROM station_coverage WHERE station_count IS NULL
    UNION ALL SELECT 'station_coverage', 'fuel_types_offered', 'not_null', count(*)
    FROM station_coverage WHERE fuel_types_offered IS NULL
    UNION ALL SELECT 'cheapest_station', 'fueltype_name', 'not_null', count(*)
    FROM cheapest_station WHERE fueltype_name IS NULL
    UNION ALL SELECT 'cheapest_station', 'station_name', 'not_null', count(*)
    FROM cheapest_station WHERE station_name IS NULL
    UNION ALL SELECT 'cheapest_station', 'price_per_litre_aud', 'not_null', count(*)
    FROM cheapest_station WHERE price_per_litre_aud IS NULL
    UNION ALL SELECT 'stage_stations', 'station_code', 'unique', count(*)
    FROM check_unique WHERE relation_name = 'stage_stations'
    UNION ALL SELECT 'fuel_types', 'fueltype_code', 'unique', count(*)
    FROM check_unique WHERE relation_name = 'fuel_types'
    UNION ALL SELECT 'brand_entities', 'brand', 'unique', count(*)
    FROM check_unique WHERE relation_name = 'brand_entities'
    UNION ALL SELECT 'dim_station', 'station_key', 'unique', count(*)
    FROM check_unique WHERE relation_name = 'dim_station'
    UNION ALL SELECT 'station_coverage', 'brand', 'unique', count(*)
    FROM check_unique WHERE relation_name = 'station_coverage'
    UNION ALL SELECT 'fct_fuel_price', 'station_key', 'relationships', count(station_key)
    FROM fct_fuel_price ANTI JOIN dim_station USING (station_key)
    UNION ALL SELECT 'fct_fuel_price', 'fueltype_key', 'relationships', count(fueltype_key)
    FROM fct_fuel_price ANTI JOIN dim_fuel_type USING (fueltype_key)
    UNION ALL SELECT 'fct_fuel_price', 'date_key', 'relationships', count(date_key)
    FROM fct_fuel_price ANTI JOIN dim_date USING (date_key)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM counted
