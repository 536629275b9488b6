-- uses: station_snapshot
WITH cells AS (
    SELECT station_code, valid_from, valid_to,
           unnest(['station_name', 'brand', 'address', 'latitude', 'longitude']) AS attribute,
           unnest([station_name, brand, address, latitude::VARCHAR, longitude::VARCHAR]) AS value
    FROM station_snapshot
)
SELECT station_code, later.valid_from AS changed_at, attribute,
       earlier.value AS old_value, later.value AS new_value
FROM cells AS earlier
JOIN cells AS later USING (station_code, attribute)
WHERE earlier.valid_to = later.valid_from AND earlier.value IS DISTINCT FROM later.value
