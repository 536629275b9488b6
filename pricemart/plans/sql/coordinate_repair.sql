WITH readings AS (
    SELECT trim(code, ' ') AS station_code, latitude, longitude,
           nullif(regexp_extract(address, '(^| )([0-9]+) *$', 2), '') AS postcode,
           try_cast(replace(latitude, ',', '.') AS DECIMAL(10, 6))::DOUBLE AS north,
           try_cast(replace(longitude, ',', '.') AS DECIMAL(10, 6))::DOUBLE AS east
    FROM stations_raw
), judged AS (
    SELECT *,
           CASE WHEN latitude IS NULL OR longitude IS NULL OR (north = 0 AND east = 0) THEN 'unknown'
                WHEN abs(north) <= 90 AND abs(east) <= 180
                    THEN if(latitude LIKE '%,%' OR longitude LIKE '%,%', 'decimal_comma', 'none')
                WHEN abs(east) <= 90 AND abs(north) <= 180 THEN 'swapped'
                ELSE 'unreadable'
           END AS fault
    FROM readings
), centres AS (
    SELECT postcode,
           avg(north) AS centre_north,
           degrees(atan2(sum(sin(radians(east))), sum(cos(radians(east))))) AS centre_east
    FROM judged
    WHERE fault = 'none'
    GROUP BY postcode
)
SELECT station_code, latitude, longitude, fault,
       CASE fault WHEN 'decimal_comma' THEN north WHEN 'swapped' THEN east ELSE centre_north END
           AS suggested_latitude,
       CASE fault WHEN 'decimal_comma' THEN east WHEN 'swapped' THEN north ELSE centre_east END
           AS suggested_longitude
FROM judged
LEFT JOIN centres USING (postcode)
WHERE fault <> 'none'
