-- uses: staged_station_loads
SELECT * EXCLUDE (station_id)
FROM staged_station_loads
QUALIFY row_number() OVER (
    PARTITION BY station_code, loaded_at
    ORDER BY station_name DESC NULLS LAST, brand DESC NULLS LAST, address DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
