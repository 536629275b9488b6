-- uses: price_observations, station_snapshot
WITH closing AS (
    SELECT *, last_updated::DATE AS price_date
    FROM price_observations
    QUALIFY last_updated = max(last_updated) OVER (PARTITION BY station_code, fuel_type, price_date)
), branded AS (
    SELECT *
    FROM closing
    JOIN station_snapshot USING (station_code)
    QUALIFY row_number() OVER (
        PARTITION BY station_code, fuel_type, price_date
        ORDER BY if(valid_from <= last_updated, valid_from, NULL) DESC NULLS LAST, valid_from) = 1
)
SELECT price_date, fuel_type, brand,
       count(*) AS station_count,
       ((2 * sum(price * 100)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_price,
       min(price) AS lowest_price,
       max(price) AS highest_price
FROM branded
GROUP BY price_date, fuel_type, brand
