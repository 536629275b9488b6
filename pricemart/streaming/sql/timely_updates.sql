-- uses: coded_prices
SELECT DISTINCT station_code, fuel_type, last_updated, price
FROM coded_prices
WHERE last_updated::DATE >= loaded_at::DATE - 2
