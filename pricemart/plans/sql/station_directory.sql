-- uses: listed_stations
WITH parts AS (
    SELECT *,
           string_split(address, ' ')[-1] AS last_word,
           regexp_full_match(last_word, '[0-9]+') AS has_postcode,
           regexp_replace(string_split(address, ',')[-1], '([^ ]+ +)?[^ ]+$', '') AS before_state,
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
               AND NOT (latitude = 0 AND longitude = 0) AS located
    FROM listed_stations
)
SELECT station_code, station_name, brand, address,
       if(has_postcode AND address LIKE '%,%', nullif(lower(trim(before_state, ' ')), ''), NULL)
           AS suburb,
       if(has_postcode, last_word, NULL) AS postcode,
       if(located, latitude, NULL) AS latitude,
       if(located, longitude, NULL) AS longitude
FROM parts
