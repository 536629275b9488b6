-- uses: staged_station_loads
WITH RECURSIVE clues AS (
    SELECT station_code, 'identifier ' || nullif(station_id, '') AS clue FROM staged_station_loads
    UNION SELECT station_code, 'address ' || nullif(lower(address), '') FROM staged_station_loads
), reachable (station_code, origin) AS (
    SELECT station_code, station_code FROM clues
    UNION
    SELECT other.station_code, origin
    FROM reachable JOIN clues USING (station_code) JOIN clues AS other USING (clue)
), codes AS (
    SELECT station_code, min(loaded_at) AS first_listed_at, max(loaded_at) AS last_listed_at
    FROM staged_station_loads
    GROUP BY station_code
), sites AS (
    SELECT reachable.station_code,
           first(origin ORDER BY first_listed_at, origin) AS site_id,
           count(*) AS code_count
    FROM reachable
    JOIN codes ON codes.station_code = origin
    GROUP BY reachable.station_code
)
SELECT * FROM sites JOIN codes USING (station_code)
