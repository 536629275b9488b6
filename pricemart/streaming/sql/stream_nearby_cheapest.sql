-- uses: usable_nearby_requests, prices_nearby
SELECT request_id,
       CASE WHEN request_id NOT IN (SELECT request_id FROM usable_nearby_requests) THEN 'invalid'
            WHEN count(station_code) = 0 THEN 'no_match'
            ELSE 'answered'
       END AS status,
       count(station_code) AS match_count,
       first(station_code ORDER BY price, station_code) AS station_code,
       min(price) AS price,
       first(distance_km ORDER BY price, station_code) AS distance_km
FROM nearby_requests
LEFT JOIN prices_nearby USING (request_id)
GROUP BY request_id
