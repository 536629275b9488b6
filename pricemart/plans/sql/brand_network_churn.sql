-- uses: station_states
WITH numbered AS (
    SELECT station_code, brand, loaded_at, dense_rank() OVER (ORDER BY loaded_at) AS number
    FROM station_states
), paired AS (
    SELECT coalesce(later.number, earlier.number + 1) AS number,
           earlier.brand AS old_brand, earlier.number IS NOT NULL AS was_listed,
           later.brand AS new_brand, later.number IS NOT NULL AS is_listed
    FROM numbered AS earlier
    FULL JOIN numbered AS later
      ON later.station_code = earlier.station_code AND later.number = earlier.number + 1
), by_brand AS (
    SELECT number, brand, was_listed, is_listed,
           was_listed AND old_brand IS NOT DISTINCT FROM brand AS was_ours,
           is_listed AND new_brand IS NOT DISTINCT FROM brand AS is_ours
    FROM paired, (SELECT DISTINCT brand FROM numbered)
)
SELECT loaded_at, brand,
       count(*) FILTER (is_ours) AS station_count,
       count(*) FILTER (is_ours AND NOT was_listed) AS opened,
       count(*) FILTER (was_ours AND NOT is_listed) AS closed,
       count(*) FILTER (is_ours AND was_listed AND NOT was_ours) AS gained,
       count(*) FILTER (was_ours AND is_listed AND NOT is_ours) AS lost
FROM by_brand
JOIN (SELECT DISTINCT number, loaded_at FROM numbered) USING (number)
WHERE was_ours OR is_ours
GROUP BY loaded_at, brand
