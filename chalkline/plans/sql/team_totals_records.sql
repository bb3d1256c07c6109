SELECT g.season, team, count(*) AS games, count(*) FILTER (label = 'over') AS overs,
    count(*) FILTER (label = 'under') AS unders, count(*) FILTER (label = 'push') AS pushes,
    overs / nullif(overs + unders, 0) AS over_rate, avg(total_runs - close_ou) AS mean_margin
FROM {settled_games} g JOIN {team_games} USING (game_pk)
WHERE close_ou IS NOT NULL GROUP BY g.season, team
