WITH openings AS (
    SELECT season, outs_when_up AS outs,
        if(on_1b IS NULL, 0, 1) + if(on_2b IS NULL, 0, 2) + if(on_3b IS NULL, 0, 4) AS bases,
        max(post_bat_score) OVER (PARTITION BY game_pk, inning, inning_topbot) - bat_score
            AS to_come
    FROM {distinct_pitches} WHERE inning BETWEEN 1 AND 8
    QUALIFY pitch_number = min(pitch_number) OVER (PARTITION BY game_pk, at_bat_number)
)
SELECT season, outs, bases, count(*) AS pa, avg(to_come) AS expected_runs,
    avg((to_come > 0)::INT) AS scoring_rate
FROM openings WHERE outs IN (0, 1, 2) GROUP BY ALL
