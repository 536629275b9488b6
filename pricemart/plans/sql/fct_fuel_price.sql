-- uses: daily_prices
SELECT md5(coalesce(nullif(station_code, ''), '*dbt_surrogate_key_null*') || '-'
           || coalesce(nullif(fuel_type, ''), '*dbt_surrogate_key_null*') || '-'
           || price_date::VARCHAR) AS price_key,
       strftime(price_date, '%Y%m%d')::INTEGER AS date_key,
       station_code,
       md5(coalesce(nullif(station_code, ''), '*dbt_surrogate_key_null*')) AS station_key,
       md5(coalesce(nullif(fuel_type, ''), '*dbt_surrogate_key_null*')) AS fueltype_key,
       price_date,
       price_per_litre_aud
FROM daily_prices
