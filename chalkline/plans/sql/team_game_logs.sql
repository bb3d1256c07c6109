WITH p AS {distinct_pitches},
sided AS (
    SELECT *, batting_side AS side, 'batting' AS kind, batting_team AS team,
        pitching_team AS opponent, batter AS player
    FROM p
    UNION ALL
    SELECT *, pitching_side, 'pitching', pitching_team, batting_team, pitcher FROM p
)
SELECT game_pk, side, kind, game_date, team, opponent, count(*) AS pitches,
    count(DISTINCT at_bat_number) AS pa, count(DISTINCT player) AS players,
    count(*) FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS hits,
    count(*) FILTER (events = 'home_run') AS home_runs,
    count(*) FILTER (events = 'walk') AS walks,
    count(*) FILTER (events = 'strikeout') AS strikeouts,
    max(post_bat_score) AS runs
FROM sided GROUP BY ALL
