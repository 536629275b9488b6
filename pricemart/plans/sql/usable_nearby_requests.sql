WITH typed AS (
    SELECT request_id,
           trim(fueltype, ' ') AS fuel_type,
           try_cast(regexp_extract(latitude, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS latitude,
           try_cast(regexp_extract(longitude, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS longitude,
           try_cast(regexp_extract(radius, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS radius,
           lower(trim(sortby, ' ')) AS sortby,
           if(lower(trim(sortascending, ' ')) = 'false', -1, 1) AS direction
    FROM nearby_requests
)
SELECT *
FROM typed
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND radius >= 0 AND isfinite(radius)
