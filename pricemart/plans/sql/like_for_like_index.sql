-- uses: market_prices
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY fuel_type ORDER BY price_date) AS number
    FROM market_prices
), ratios AS (
    SELECT later.fuel_type, later.price_date,
           count(earlier.price) AS matched_stations,
           coalesce(geomean(later.price::DOUBLE / earlier.price), 1) AS day_ratio
    FROM numbered AS later
    LEFT JOIN numbered AS earlier
      ON earlier.station_code = later.station_code AND earlier.fuel_type = later.fuel_type
     AND earlier.number = later.number - 1
    GROUP BY later.fuel_type, later.price_date
)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY fuel_type ORDER BY price_date) AS price_index
FROM ratios
