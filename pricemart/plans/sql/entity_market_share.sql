-- uses: price_star_table
WITH sized AS (
    SELECT *, count(DISTINCT station_code) OVER (PARTITION BY year_month, product_category) AS sellers
    FROM price_star_table
)
SELECT year_month, product_category, abn,
       count(DISTINCT station_code) AS station_count,
       count(DISTINCT lower(brand)) AS brand_count,
       count(DISTINCT station_code) / max(sellers) AS station_share,
       ((2 * sum(price_per_litre_aud * 1000)::BIGINT + count(*)) // (2 * count(*))
           * 0.001)::DECIMAL(12, 3) AS avg_price
FROM sized
GROUP BY year_month, product_category, abn
