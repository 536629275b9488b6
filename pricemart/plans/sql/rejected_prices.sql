-- uses: stage_stations
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(lastupdated, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d? *')
                AND lastupdated NOT LIKE '%/0000 %'
                THEN try_strptime(trim(lastupdated, ' '), '%d/%m/%Y %H:%M:%S')
           END AS last_updated
    FROM prices_raw
)
SELECT * EXCLUDE (last_updated),
       CASE WHEN price IS NULL THEN 'missing_price'
            WHEN price <= 0 THEN 'non_positive_price'
            WHEN last_updated IS NULL THEN 'bad_timestamp'
            ELSE 'unknown_station'
       END AS reason
FROM parsed
WHERE (price > 0 AND last_updated IS NOT NULL
       AND trim(stationcode, ' ') IN (SELECT station_code FROM stage_stations)) IS NOT TRUE
