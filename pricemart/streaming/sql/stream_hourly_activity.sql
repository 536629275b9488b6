-- uses: timely_updates
SELECT fuel_type, date_trunc('hour', last_updated) AS hour_start,
       count(*) AS updates, min(price) AS lowest_price, max(price) AS highest_price
FROM timely_updates
GROUP BY ALL
