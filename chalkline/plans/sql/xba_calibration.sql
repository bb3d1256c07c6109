WITH balls AS (
    SELECT season, xba, events IN ('single', 'double', 'triple', 'home_run') AS is_hit,
        len([tenth FOR tenth IN range(1, 10) IF xba >= tenth / 10])::INT AS bucket
    FROM {distinct_pitches} WHERE events IS NOT NULL AND xba BETWEEN 0 AND 1
)
SELECT season, bucket, count(*) AS batted_balls, count(*) FILTER (is_hit) AS hits,
    avg(xba) AS mean_xba, avg(is_hit::INT) AS hit_rate, avg(pow(xba - is_hit::INT, 2)) AS brier
FROM balls GROUP BY ALL
