WITH balls AS (
    SELECT DISTINCT game_pk, at_bat_number, pitch_number, game_year AS season, events,
        hit_location AS position, estimated_ba_using_speedangle AS xba,
        [pitcher, fielder_2, fielder_3, fielder_4, fielder_5, fielder_6, fielder_7, fielder_8,
            fielder_9][hit_location] AS fielder
    FROM pitches WHERE type = 'X' AND events <> 'home_run' AND hit_location BETWEEN 1 AND 9
),
fielders AS (
    SELECT season, position, fielder, count(*) AS chances,
        count(*) FILTER (events NOT IN ('single', 'double', 'triple', 'field_error')) AS outs,
        sum(1 - xba) AS expected_outs
    FROM balls WHERE NOT isnan(xba) AND xba BETWEEN 0 AND 1 AND fielder IS NOT NULL GROUP BY ALL
)
SELECT *, outs - expected_outs
    - chances * sum(outs - expected_outs) OVER peers / sum(chances) OVER peers AS outs_saved
FROM fielders WINDOW peers AS (PARTITION BY season, position)
