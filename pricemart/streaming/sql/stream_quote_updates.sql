-- uses: timely_updates
SELECT request_id, station_code, requested_at, fuel_type, last_updated, price
FROM station_requests
JOIN timely_updates ON station_code = trim(stationcode, ' ')
WHERE last_updated > requested_at AND last_updated <= requested_at + INTERVAL 1 HOUR
