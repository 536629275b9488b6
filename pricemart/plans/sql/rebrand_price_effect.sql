-- uses: market_prices, station_snapshot
WITH rebrands AS (
    SELECT station_code, valid_from AS changed_at, brand AS new_brand,
           lag(brand) OVER (PARTITION BY station_code ORDER BY valid_from) AS old_brand
    FROM station_snapshot
    QUALIFY lower(old_brand) <> lower(new_brand)
), levels AS (
    SELECT *, price / avg(price) OVER (PARTITION BY fuel_type, price_date) AS ratio FROM market_prices
), around AS (
    SELECT *,
           price_date - changed_at::DATE BETWEEN -7 AND -1 AS is_before,
           price_date - changed_at::DATE BETWEEN 1 AND 7 AS is_after
    FROM rebrands
    JOIN levels USING (station_code)
)
SELECT station_code, changed_at, fuel_type, old_brand, new_brand,
       count(*) FILTER (is_before) AS days_before,
       count(*) FILTER (is_after) AS days_after,
       avg(ratio) FILTER (is_before) AS level_before,
       avg(ratio) FILTER (is_after) AS level_after
FROM around
GROUP BY ALL
HAVING days_before > 0 AND days_after > 0
