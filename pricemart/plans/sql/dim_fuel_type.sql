SELECT md5(coalesce(nullif(fueltype_code, ''), '*dbt_surrogate_key_null*')) AS fueltype_key, *
FROM fuel_types
