-- Every game twice, as each team saw it.
WITH games AS {game_results}
SELECT game_pk, 'home' AS side, season, home_team AS team, away_team AS opponent, game_date,
    game_type, home_score AS runs_scored, away_score AS runs_allowed
FROM games
UNION ALL
SELECT game_pk, 'away', season, away_team, home_team, game_date, game_type, away_score, home_score
FROM games
