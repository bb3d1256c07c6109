SELECT game_pk, side, season, team, opponent, game_date,
    CAST(row_number() OVER so_far AS INT) AS game_number, runs_scored, runs_allowed,
    CASE sign(runs_scored - runs_allowed) WHEN 1 THEN 'W' WHEN -1 THEN 'L' ELSE 'T' END AS result,
    count(*) FILTER (runs_scored > runs_allowed) OVER so_far AS wins,
    count(*) FILTER (runs_scored < runs_allowed) OVER so_far AS losses,
    count(*) FILTER (runs_scored = runs_allowed) OVER so_far AS ties
FROM {team_games} WHERE game_type = 'R'
WINDOW so_far AS (PARTITION BY season, team ORDER BY game_date, game_pk)
