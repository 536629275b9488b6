-- uses: price_star_table
WITH sums AS (
    SELECT DISTINCT fueltype_name, brand, price_date,
           count(*) OVER one_week AS prices_7d,
           (sum(price_per_litre_aud * 1000) OVER one_week)::BIGINT AS total_7d,
           count(*) OVER four_weeks AS prices_28d,
           (sum(price_per_litre_aud * 1000) OVER four_weeks)::BIGINT AS total_28d
    FROM price_star_table
    WINDOW series AS (PARTITION BY fueltype_name, brand ORDER BY price_date),
           one_week AS (series RANGE INTERVAL 6 DAYS PRECEDING),
           four_weeks AS (series RANGE INTERVAL 27 DAYS PRECEDING)
)
SELECT fueltype_name, brand, price_date,
       prices_7d,
       ((2 * total_7d + prices_7d) // (2 * prices_7d) * 0.001)::DECIMAL(12, 3) AS avg_price_7d,
       prices_28d,
       ((2 * total_28d + prices_28d) // (2 * prices_28d) * 0.001)::DECIMAL(12, 3) AS avg_price_28d
FROM sums
