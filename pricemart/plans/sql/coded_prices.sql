-- uses: stage_prices
SELECT *
FROM stage_prices
WHERE price > 0 AND last_updated IS NOT NULL AND station_code <> '' AND fuel_type <> ''
