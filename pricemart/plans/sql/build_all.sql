-- uses: run_checks
WITH sizes (relation_name, layer, row_count) AS (
    SELECT 'fuel_types', 'bronze', count(*) FROM fuel_types
    UNION ALL SELECT 'brand_entities', 'bronze', count(*) FROM brand_entities
    UNION ALL SELECT 'stage_stations', 'bronze', count(*) FROM stage_stations
    UNION ALL SELECT 'stage_prices', 'bronze', count(*) FROM stage_prices
    UNION ALL SELECT 'daily_prices', 'silver', count(*) FROM daily_prices
    UNION ALL SELECT 'station_entity', 'silver', count(*) FROM station_entity
    UNION ALL SELECT 'dim_date', 'gold', count(*) FROM dim_date
    UNION ALL SELECT 'dim_fuel_type', 'gold', count(*) FROM dim_fuel_type
    UNION ALL SELECT 'dim_station', 'gold', count(*) FROM dim_station
    UNION ALL SELECT 'fct_fuel_price', 'gold', count(*) FROM fct_fuel_price
    UNION ALL SELECT 'daily_price_summary', 'gold', count(*) FROM daily_price_summary
    UNION ALL SELECT 'price_movement', 'gold', count(*) FROM price_movement
    UNION ALL SELECT 'station_coverage', 'gold', count(*) FROM station_coverage
    UNION ALL SELECT 'cheapest_station', 'gold', count(*) FROM cheapest_station
    UNION ALL SELECT 'station_snapshot', 'silver', count(DISTINCT station_code) FROM stage_stations
)
SELECT relation_name, layer, row_count, count(*) FILTER (status = 'fail') AS failed_checks
FROM sizes
LEFT JOIN run_checks USING (relation_name)
GROUP BY ALL
