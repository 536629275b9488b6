-- uses: market_prices, station_pairs
WITH rivals AS (
    SELECT pair.station_code, fuel_type, price_date, price AS rival_price
    FROM station_pairs AS pair
    JOIN market_prices ON market_prices.station_code = other_code
    WHERE distance_km <= 5
), compared AS (
    SELECT station_code, fuel_type, price_date, price,
           count(rival_price) AS rival_count,
           count(*) FILTER (rival_price < price) AS cheaper_rivals,
           min(rival_price) AS lowest_rival_price,
           sum((price - rival_price) * 100)::BIGINT AS gap
    FROM market_prices
    LEFT JOIN rivals USING (station_code, fuel_type, price_date)
    WHERE latitude IS NOT NULL
    GROUP BY station_code, fuel_type, price_date, price
)
SELECT * EXCLUDE (gap),
       (sign(gap) * ((2 * abs(gap) + rival_count) // nullif(2 * rival_count, 0)) * 0.01)::DECIMAL(10, 2)
           AS gap_to_rivals
FROM compared
