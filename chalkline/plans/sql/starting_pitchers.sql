SELECT game_pk, pitching_side AS side, game_date,
    first(pitcher ORDER BY at_bat_number, pitch_number) AS pitcher
FROM {distinct_pitches} WHERE inning = 1 GROUP BY ALL
