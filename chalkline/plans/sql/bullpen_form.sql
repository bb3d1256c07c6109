WITH relief AS (
    SELECT p.* FROM {distinct_pitches} p
    JOIN {starting_pitchers} s ON s.game_pk = p.game_pk AND s.side = p.pitching_side
    WHERE p.pitcher <> s.pitcher
)
SELECT g.game_pk, side, team, g.game_date, count(pitcher) AS relief_pitches,
    count(DISTINCT pitcher) AS relievers, median(xba) AS xba
FROM {team_games} g
LEFT JOIN relief h
    ON h.pitching_team = g.team AND h.game_date BETWEEN g.game_date - 28 AND g.game_date - 1
GROUP BY ALL
