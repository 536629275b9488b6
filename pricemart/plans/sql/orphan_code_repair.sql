-- uses: stage_prices, stage_stations
WITH codes AS (
    SELECT station_code, count(*) AS price_rows, false AS listed
    FROM stage_prices
    ANTI JOIN stage_stations USING (station_code)
    GROUP BY station_code
    UNION SELECT station_code, 0, true FROM stage_stations
), loosened AS (
    SELECT *,
           ltrim(regexp_replace(upper(regexp_replace(station_code, '[ \t]', '', 'g')), '\.0$', ''), '0')
               AS loose
    FROM codes
    WHERE station_code IS NOT NULL
)
SELECT orphan.station_code, orphan.price_rows,
       count(known.station_code) AS candidates,
       if(count(known.station_code) = 1, min(known.station_code), NULL) AS suggested_code
FROM loosened AS orphan
LEFT JOIN loosened AS known ON known.listed AND known.loose = orphan.loose AND known.loose <> ''
WHERE NOT orphan.listed
GROUP BY orphan.station_code, orphan.price_rows
