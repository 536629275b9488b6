-- uses: coded_prices
SELECT request_id, station_code, fuel_type,
       arg_max(price, (last_updated, loaded_at, price)) AS price,
       max(last_updated) AS last_updated
FROM station_requests
JOIN coded_prices ON station_code = trim(stationcode, ' ') AND loaded_at <= requested_at
GROUP BY request_id, station_code, fuel_type
