-- uses: daily_price_summary
SELECT * FROM daily_price_summary
