-- uses: price_records
SELECT * EXCLUDE (endpoint) FROM price_records WHERE endpoint = 'prices_new'
