-- uses: payload_elements
SELECT payload_id, position, fetched_at,
       element ->> 'stationid' AS stationid,
       element ->> 'code' AS code,
       element ->> 'brand' AS brand,
       element ->> 'brandid' AS brandid,
       element ->> 'name' AS name,
       element ->> 'address' AS address,
       element ->> '$.location.latitude' AS latitude,
       element ->> '$.location.longitude' AS longitude
FROM payload_elements
WHERE endpoint = 'reference'
