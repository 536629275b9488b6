-- uses: daily_prices
SELECT DISTINCT
       strftime(price_date, '%Y%m%d')::INTEGER AS date_key,
       price_date,
       year(price_date)::INTEGER AS year,
       month(price_date)::INTEGER AS month,
       strftime(price_date, '%b') AS month_name,
       strftime(price_date, '%Y-%m') AS year_month,
       day(price_date)::INTEGER AS day_of_month,
       strftime(price_date, '%a') AS day_name,
       isodow(price_date) > 5 AS is_weekend
FROM daily_prices
