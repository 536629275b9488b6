-- uses: market_prices
WITH sorted AS (
    SELECT fuel_type, price_date, count(*) AS station_count, list(price ORDER BY price) AS prices
    FROM market_prices
    GROUP BY fuel_type, price_date
)
SELECT fuel_type, price_date, station_count,
       prices[1] AS lowest_price,
       prices[(station_count * 10 + 99) // 100] AS p10,
       prices[(station_count * 25 + 99) // 100] AS p25,
       prices[(station_count * 50 + 99) // 100] AS p50,
       prices[(station_count * 75 + 99) // 100] AS p75,
       prices[(station_count * 90 + 99) // 100] AS p90,
       prices[-1] AS highest_price
FROM sorted
