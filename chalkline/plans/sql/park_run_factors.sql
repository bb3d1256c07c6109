SELECT *, home_mean_total / nullif(road_mean_total, 0) AS park_factor
FROM (
    SELECT season, team,
        count(*) FILTER (side = 'home') AS home_games,
        count(*) FILTER (side = 'away') AS road_games,
        avg(runs_scored + runs_allowed) FILTER (side = 'home') AS home_mean_total,
        avg(runs_scored + runs_allowed) FILTER (side = 'away') AS road_mean_total
    FROM {team_games} WHERE game_type = 'R' GROUP BY ALL
)
