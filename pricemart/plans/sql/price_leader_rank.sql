-- uses: price_followers
WITH RECURSIVE shares AS (
    SELECT *, followed_rises / sum(followed_rises) OVER (PARTITION BY follower_code) AS share
    FROM price_followers
), scores (iteration, station_code, score) AS (
    SELECT DISTINCT 0, unnest([leader_code, follower_code]), 1::DOUBLE FROM shares
    UNION ALL
    SELECT iteration + 1, station_code,
           0.15 + 0.85 * (
               coalesce(received, 0)
               + avg(if(station_code IN (SELECT follower_code FROM shares), 0, score)) OVER ())
    FROM scores
    LEFT JOIN (
        SELECT leader_code AS station_code, sum(score * share) AS received
        FROM scores JOIN shares ON follower_code = scores.station_code
        GROUP BY leader_code
    ) USING (station_code)
    WHERE iteration < 20
)
SELECT station_code, score AS leader_score,
       (SELECT count(*) FROM shares WHERE leader_code = station_code) AS followers
FROM scores
WHERE iteration = 20
