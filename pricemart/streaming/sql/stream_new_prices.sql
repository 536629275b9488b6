-- uses: staged_price_records
SELECT * EXCLUDE (endpoint) FROM staged_price_records WHERE endpoint = 'prices_new'
