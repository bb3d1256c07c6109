WITH p AS {distinct_pitches},
appearances AS (
    SELECT game_pk, max(pitch_number) - count(*) AS missing, count(events) = 0 AS unfinished
    FROM p GROUP BY game_pk, at_bat_number
),
gaps AS (
    SELECT game_pk, sum(missing)::BIGINT AS missing_pitches,
        count(*) FILTER (unfinished) AS unfinished_pas
    FROM appearances GROUP BY game_pk
),
delivered AS (SELECT game_pk, count(*) AS delivered FROM pitches GROUP BY game_pk)
SELECT game_pk, game_date, count(*) AS pitches, delivered - count(*) AS repeated_rows,
    count(*) FILTER (is_late) AS late_pitches,
    max(at_bat_number) - count(DISTINCT at_bat_number) AS missing_pas,
    missing_pitches, unfinished_pas,
    count(*) FILTER (type = 'X' AND xba IS NULL) AS missing_xba,
    count(DISTINCT inning_topbot) FILTER (inning = 1) = 2 AS has_starters
FROM p JOIN gaps USING (game_pk) JOIN delivered USING (game_pk)
GROUP BY game_pk, game_date, delivered, missing_pitches, unfinished_pas
