-- uses: build_all
WITH RECURSIVE needs (relation_name, inputs) AS (
    VALUES ('station_entity', ['brand_entities']),
           ('dim_station', ['station_entity']),
           ('dim_fuel_type', ['fuel_types']),
           ('daily_price_summary', ['fct_fuel_price', 'dim_fuel_type', 'dim_station']),
           ('price_movement', ['fct_fuel_price', 'dim_fuel_type']),
           ('station_coverage', ['fct_fuel_price', 'dim_fuel_type', 'dim_station']),
           ('cheapest_station', ['fct_fuel_price', 'dim_fuel_type', 'dim_station'])
), blocked (relation_name, skipped) AS (
    SELECT relation_name, false FROM build_all WHERE failed_checks > 0
    UNION
    SELECT needs.relation_name, true FROM needs JOIN blocked ON blocked.relation_name IN inputs
), outcomes AS (
    SELECT *, relation_name IN (SELECT relation_name FROM blocked WHERE skipped) AS skipped
    FROM build_all
    WHERE relation_name <> 'station_snapshot'
)
SELECT relation_name,
       CASE WHEN skipped THEN 'skipped'
            WHEN failed_checks = 0 THEN 'passed'
            WHEN relation_name IN ('stage_stations', 'stage_prices') THEN 'warned'
            ELSE 'failed'
       END AS status,
       if(skipped, NULL, row_count) AS row_count,
       if(skipped, NULL, failed_checks) AS failed_checks
FROM outcomes
