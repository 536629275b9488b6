-- uses: price_observations
WITH days AS (
    SELECT station_code, fuel_type, last_updated::DATE AS price_date,
           list(price ORDER BY last_updated) AS prices
    FROM price_observations
    GROUP BY ALL
)
SELECT station_code, fuel_type, price_date,
       prices[1] AS open_price,
       list_max(prices) AS high_price,
       list_min(prices) AS low_price,
       prices[-1] AS close_price,
       len(prices) AS observations,
       len([place FOR place IN range(1, len(prices)) IF prices[place] <> prices[place + 1]])
           AS price_changes
FROM days
