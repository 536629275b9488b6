-- uses: stage_prices
SELECT 'station_code' AS column_name, * FROM stage_prices WHERE station_code IS NULL
UNION ALL SELECT 'fuel_type', * FROM stage_prices WHERE fuel_type IS NULL
UNION ALL SELECT 'price', * FROM stage_prices WHERE price IS NULL
UNION ALL SELECT 'last_updated', * FROM stage_prices WHERE last_updated IS NULL
