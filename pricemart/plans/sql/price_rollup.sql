-- uses: price_star_table
SELECT year_month, product_category, brand,
       grouping(year_month) = 1 AS all_months,
       grouping(product_category) = 1 AS all_categories,
       grouping(brand) = 1 AS all_brands,
       count(*) AS price_count,
       count(DISTINCT station_code) AS station_count,
       ((2 * sum(price_per_litre_aud * 1000)::BIGINT + count(*)) // (2 * count(*))
           * 0.001)::DECIMAL(12, 3) AS avg_price,
       min(price_per_litre_aud) AS lowest_price,
       max(price_per_litre_aud) AS highest_price
FROM price_star_table
GROUP BY CUBE (year_month, product_category, brand)
HAVING count(*) > 0
