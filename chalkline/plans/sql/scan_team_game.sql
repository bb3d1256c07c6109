SELECT pitching_team AS team, game_date, batting_team AS opponent, pitching_side AS side,
    game_pk, at_bat_number, pitch_number, inning, pitcher, batter
FROM {distinct_pitches}
