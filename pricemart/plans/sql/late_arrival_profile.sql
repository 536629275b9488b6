-- uses: price_observations, station_directory
WITH delays AS (
    SELECT brand, (first_loaded_at::DATE - last_updated::DATE)::INTEGER AS delay_days,
           count(*) AS observations
    FROM price_observations
    JOIN station_directory USING (station_code)
    GROUP BY ALL
)
SELECT *,
       sum(observations) OVER (PARTITION BY brand ORDER BY delay_days)
           / sum(observations) OVER (PARTITION BY brand) AS cumulative_share
FROM delays
