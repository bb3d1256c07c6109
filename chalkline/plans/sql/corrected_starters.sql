SELECT game_pk, pitching_side AS side, played_on AS game_date,
    first(pitcher ORDER BY at_bat_number, pitch_number) AS pitcher
FROM {corrected_pitches} WHERE inning = 1 GROUP BY ALL
