-- uses: stage_stations
SELECT station.*,
       abn,
       entity_name AS abr_entity_name,
       entity_type AS abr_entity_type,
       coalesce(match_confidence, 'UNMATCHED') AS abr_match_confidence,
       coalesce(match_method, 'NO_MATCH') AS abr_match_method,
       coalesce(is_verified_via_live_abr_api, false) AS abr_is_verified_via_live_abr_api
FROM (SELECT DISTINCT station_code, station_name, brand FROM stage_stations) AS station
LEFT JOIN brand_entities AS entity ON lower(station.brand) = lower(trim(entity.brand, ' '))
