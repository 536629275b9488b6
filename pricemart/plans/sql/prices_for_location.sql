-- uses: station_directory, current_prices
SELECT request_id, station_code,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(lower(trim(sortascending, ' ')) = 'false', -price, price), station_code
       )::INTEGER AS position,
       station_name, brand, address, price, last_updated
FROM station_directory
JOIN current_prices USING (station_code)
JOIN location_requests
  ON fuel_type = trim(fueltype, ' ') AND lower(trim(namedlocationid, ' ')) IN (postcode, suburb)
