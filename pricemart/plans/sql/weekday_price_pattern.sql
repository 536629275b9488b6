-- uses: market_prices
WITH compared AS (
    SELECT *, price / avg(price) OVER same_week AS ratio
    FROM market_prices
    WHERE postcode IS NOT NULL
    WINDOW same_week AS (PARTITION BY station_code, fuel_type, yearweek(price_date))
    QUALIFY count(*) OVER same_week > 1
)
SELECT postcode, fuel_type, strftime(price_date, '%a') AS day_name,
       count(*) AS price_count, avg(ratio) AS relative_price
FROM compared
GROUP BY ALL
