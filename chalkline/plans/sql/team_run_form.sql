WITH games AS {team_games}
SELECT g.game_pk, g.side, g.team, g.game_date,
    count(*) FILTER (g.game_date - h.game_date <= 28) AS prior_games,
    avg(h.runs_scored) FILTER (g.game_date - h.game_date <= 28) AS runs_scored,
    avg(h.runs_allowed) FILTER (g.game_date - h.game_date <= 28) AS runs_allowed,
    min(g.game_date - h.game_date)::INT AS days_since_game
FROM games g LEFT JOIN games h ON h.team = g.team AND h.game_date < g.game_date
GROUP BY ALL
