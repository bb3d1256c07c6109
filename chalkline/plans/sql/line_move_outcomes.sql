SELECT season,
    CASE sign(close_ou - open_ou) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'none' END AS direction,
    count(*) AS games, count(*) FILTER (label = 'over') AS overs,
    count(*) FILTER (label = 'under') AS unders, count(*) FILTER (label = 'push') AS pushes,
    avg(abs(total_runs - open_ou)) AS open_error, avg(abs(total_runs - close_ou)) AS close_error,
    (overs - unders) / sqrt(nullif(overs + unders, 0)) AS z_score
FROM {settled_games} WHERE open_ou IS NOT NULL AND close_ou IS NOT NULL GROUP BY season, direction
