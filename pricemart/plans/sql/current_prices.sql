-- uses: latest_prices
SELECT * EXCLUDE (loaded_at) FROM latest_prices
