SELECT trim(stationcode, ' ') AS station_code,
       trim(fueltype, ' ') AS fuel_type,
       price,
       CASE WHEN regexp_full_match(lastupdated, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d? *')
            AND lastupdated NOT LIKE '%/0000 %'
            THEN try_strptime(trim(lastupdated, ' '), '%d/%m/%Y %H:%M:%S')
       END AS last_updated,
       loaded_at
FROM prices_raw
