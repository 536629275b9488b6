-- uses: stage_prices, stage_stations
WITH judged AS (
    SELECT *,
           (price > 0 AND last_updated IS NOT NULL) IS TRUE AS valid,
           (station_code IN (SELECT station_code FROM stage_stations)) IS TRUE AS listed
    FROM stage_prices
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY valid, station_code, fuel_type, last_updated::DATE
                              ORDER BY last_updated DESC, loaded_at DESC, price DESC) AS place
    FROM judged
)
SELECT loaded_at::DATE AS load_date,
       count(*) AS raw_rows,
       count(*) FILTER (NOT valid) AS invalid_rows,
       count(*) FILTER (valid AND NOT listed) AS orphan_rows,
       count(*) FILTER (valid AND listed AND place > 1) AS superseded_rows,
       count(*) FILTER (valid AND listed AND place = 1) AS kept_rows
FROM ranked
GROUP BY load_date
