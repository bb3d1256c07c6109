SELECT DISTINCT game_pk, batting_side AS side, game_date, batter FROM {distinct_pitches}
