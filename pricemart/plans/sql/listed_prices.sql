-- uses: stage_prices, stage_stations
SELECT *
FROM stage_prices
SEMI JOIN stage_stations USING (station_code)
WHERE price > 0 AND last_updated IS NOT NULL
