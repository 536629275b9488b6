-- uses: price_observations, station_pairs
WITH rises AS (
    SELECT station_code, fuel_type, last_updated
    FROM price_observations
    QUALIFY price >= 1.05 * lag(price) OVER (PARTITION BY station_code, fuel_type ORDER BY last_updated)
), followed AS (
    SELECT leader.station_code AS leader_code, follower.station_code AS follower_code,
           date_diff('second', leader.last_updated, min(follower.last_updated)) / 3600 AS lag_hours
    FROM rises AS leader
    JOIN station_pairs USING (station_code)
    JOIN rises AS follower ON follower.station_code = other_code AND follower.fuel_type = leader.fuel_type
    WHERE distance_km <= 5
      AND follower.last_updated > leader.last_updated
      AND follower.last_updated <= leader.last_updated + INTERVAL 24 HOURS
    GROUP BY leader_code, follower_code, leader.fuel_type, leader.last_updated
)
SELECT leader_code, follower_code,
       (SELECT count(*) FROM rises WHERE station_code = leader_code) AS leader_rises,
       count(*) AS followed_rises,
       avg(lag_hours) AS mean_lag_hours
FROM followed
GROUP BY leader_code, follower_code
