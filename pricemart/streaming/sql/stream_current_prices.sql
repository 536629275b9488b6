-- uses: latest_prices
SELECT * FROM latest_prices
