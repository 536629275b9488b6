SELECT trim(stationid, ' ') AS station_id,
       trim(code, ' ') AS station_code,
       trim(brand, ' ') AS brand,
       trim(brandid, ' ') AS brand_id,
       trim(name, ' ') AS station_name,
       trim(address, ' ') AS address,
       try_cast(regexp_extract(latitude, '^\s*([-+.\deE]+)\s*$', 1) AS DECIMAL(10, 6)) AS latitude,
       try_cast(regexp_extract(longitude, '^\s*([-+.\deE]+)\s*$', 1) AS DECIMAL(10, 6)) AS longitude,
       loaded_at
FROM stations_raw
