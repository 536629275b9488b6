-- uses: price_observations
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY station_code, fuel_type ORDER BY last_updated)
           - row_number() OVER (PARTITION BY station_code, fuel_type, price ORDER BY last_updated) AS run
    FROM price_observations
), runs AS (
    SELECT station_code, fuel_type, price, min(last_updated) AS valid_from, count(*) AS observations
    FROM numbered
    GROUP BY station_code, fuel_type, price, run
)
SELECT station_code, fuel_type, valid_from,
       lead(valid_from) OVER (PARTITION BY station_code, fuel_type ORDER BY valid_from) AS valid_to,
       price, observations
FROM runs
