-- uses: current_prices
SELECT request_id, current_prices.*
FROM station_requests
JOIN current_prices ON station_code = trim(stationcode, ' ')
