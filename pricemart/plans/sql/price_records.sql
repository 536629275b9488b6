-- uses: payload_elements
SELECT endpoint, payload_id, position, fetched_at,
       element ->> 'stationcode' AS stationcode,
       element ->> 'fueltype' AS fueltype,
       element ->> 'price' AS price,
       element ->> 'lastupdated' AS lastupdated
FROM payload_elements
WHERE endpoint IN ('prices', 'prices_new')
