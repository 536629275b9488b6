-- uses: stage_prices
WITH source_fuels AS (
    SELECT unnest(try_cast(body AS JSON) -> '$.fueltypes.items[*]') AS fuel FROM reference_payloads
), mentions AS (
    SELECT trim(fuel ->> 'code', ' ') AS fuel_type, true AS listed, fuel ->> 'name' AS name
    FROM source_fuels
    UNION ALL BY NAME
    SELECT fuel_type, false AS listed, station_code FROM stage_prices
)
SELECT fuel_type,
       bool_or(listed) AS in_source_list,
       max(name) AS source_name,
       count(*) FILTER (NOT listed) AS price_rows,
       count(DISTINCT station_code) AS station_count
FROM mentions
WHERE fuel_type <> '' AND fuel_type NOT IN (SELECT fueltype_code FROM fuel_types)
GROUP BY fuel_type
