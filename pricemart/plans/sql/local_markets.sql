-- uses: station_directory, station_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_code, other_code FROM station_pairs WHERE distance_km <= 2
), reachable (station_code, origin) AS (
    SELECT station_code, station_code FROM station_directory WHERE latitude IS NOT NULL
    UNION
    SELECT other_code, origin FROM reachable JOIN links USING (station_code)
), markets AS (
    SELECT station_code, min(origin) AS market_id FROM reachable GROUP BY station_code
)
SELECT station_code, market_id,
       count(*) OVER (PARTITION BY market_id) AS market_size,
       count(DISTINCT lower(brand)) OVER (PARTITION BY market_id) AS brand_count
FROM markets
JOIN station_directory USING (station_code)
