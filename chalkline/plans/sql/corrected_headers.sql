SELECT DISTINCT game_pk, played_on AS game_date, home_team, away_team
FROM {corrected_pitches} WHERE played_on IS NOT NULL
