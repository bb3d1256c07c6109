WITH traded AS (
    SELECT playerid, yearid, list(teamid ORDER BY stint) AS teams
    FROM batting_stints GROUP BY ALL HAVING count(DISTINCT teamid) > 1
),
ids AS (
    SELECT * FROM {clean_register}
    QUALIFY row_number() OVER (PARTITION BY key_bbref ORDER BY key_mlbam) = 1
)
SELECT playerid, yearid, traded.teams, key_mlbam, team AS leaderboard_team, pa AS leaderboard_pa,
    (
        SELECT count(DISTINCT game_date) FROM pitches
        WHERE batter = key_mlbam AND game_year = yearid
    ) AS batter_days
FROM traded
LEFT JOIN ids ON playerid = key_bbref
LEFT JOIN season_batting ON idfg = key_fangraphs AND season = yearid AND pa >= 5
