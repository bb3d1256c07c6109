SELECT DISTINCT game_pk, game_date, home_team, away_team FROM pitches
