SELECT DISTINCT game_pk, batting_side AS side, played_on AS game_date, batter
FROM {corrected_pitches} WHERE played_on IS NOT NULL
