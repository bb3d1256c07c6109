WITH records AS (
    SELECT season, team, max(wins) AS wins, max(losses) AS losses, max(ties) AS ties
    FROM {schedule_and_record} GROUP BY ALL
),
placed AS (
    SELECT season, team, lgid, division, wins, losses, ties,
        wins / nullif(wins + losses, 0) AS win_pct
    FROM records LEFT JOIN teams ON teamid = team AND yearid = season
)
SELECT *,
    CAST(rank() OVER (
        PARTITION BY season, lgid, division ORDER BY win_pct DESC NULLS LAST
    ) AS INT) AS division_rank,
    (max(wins - losses) OVER (PARTITION BY season, lgid, division) - (wins - losses)) / 2
        AS games_behind
FROM placed
