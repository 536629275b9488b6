-- uses: price_records
SELECT endpoint, payload_id, position,
       trim(stationcode, ' ') AS station_code,
       trim(fueltype, ' ') AS fuel_type,
       try_cast(regexp_extract(price, '^\s*([-+.\deE]+)\s*$', 1) AS DECIMAL(10, 2)) AS price,
       CASE WHEN regexp_full_match(lastupdated, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d? *')
            AND lastupdated NOT LIKE '%/0000 %'
            THEN try_strptime(trim(lastupdated, ' '), '%d/%m/%Y %H:%M:%S')
       END AS last_updated,
       fetched_at AS loaded_at
FROM price_records
