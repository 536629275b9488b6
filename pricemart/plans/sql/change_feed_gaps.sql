-- uses: staged_price_records
WITH kept AS (
    SELECT *
    FROM staged_price_records
    WHERE price > 0 AND last_updated IS NOT NULL AND station_code <> '' AND fuel_type <> ''
), pulled AS (
    SELECT * FROM kept WHERE endpoint = 'prices'
), announced AS (
    SELECT * FROM kept WHERE endpoint = 'prices_new'
)
SELECT station_code, fuel_type, last_updated, price, min(loaded_at) AS first_pulled_at
FROM pulled
ANTI JOIN announced USING (station_code, fuel_type, last_updated, price)
WHERE last_updated > (SELECT min(loaded_at) FROM pulled)
GROUP BY ALL
