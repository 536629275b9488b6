-- uses: station_directory, current_prices
WITH aged AS (
    SELECT *, (SELECT max(loaded_at)::DATE FROM prices_raw) - last_updated::DATE AS age FROM current_prices
)
SELECT station_code, brand,
       max(last_updated) AS last_updated,
       min(age)::INTEGER AS age_days,
       count(age) AS fuel_count,
       count(*) FILTER (age > 2) AS stale_fuels,
       CASE WHEN count(age) = 0 THEN 'never' WHEN min(age) > 2 THEN 'stale' ELSE 'fresh' END AS status
FROM station_directory
LEFT JOIN aged USING (station_code)
GROUP BY station_code, brand
