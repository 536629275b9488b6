-- uses: stage_stations, station_entity
SELECT md5(coalesce(nullif(station_code, ''), '*dbt_surrogate_key_null*')) AS station_key,
       station_code, station.station_name, station.brand, address, latitude, longitude,
       entity.* EXCLUDE (station_code, station_name, brand)
FROM stage_stations AS station
LEFT JOIN station_entity AS entity USING (station_code)
