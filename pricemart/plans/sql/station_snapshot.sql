-- uses: station_states
WITH described AS (
    SELECT *, json_array(station_name, brand, address, latitude, longitude)::VARCHAR AS description
    FROM station_states
), changes AS (
    SELECT *
    FROM described
    QUALIFY description IS DISTINCT FROM
            lag(description) OVER (PARTITION BY station_code ORDER BY loaded_at)
)
SELECT * EXCLUDE (description, loaded_at),
       loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY station_code ORDER BY loaded_at) AS valid_to
FROM changes
