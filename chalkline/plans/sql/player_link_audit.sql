WITH batters AS (
    SELECT game_year AS season, batter, count(DISTINCT (game_pk, at_bat_number)) AS pa
    FROM pitches GROUP BY ALL
),
linked AS (
    SELECT *,
        (SELECT count(*) FROM batting_stints WHERE playerid = key_bbref AND yearid = season)
            AS stints
    FROM batters LEFT JOIN {clean_register} ON batter = key_mlbam
)
SELECT season, batter, pa,
    CASE WHEN NOT EXISTS (FROM player_register r WHERE r.key_mlbam = batter) THEN 'unregistered'
        WHEN key_mlbam IS NULL THEN 'not_stored'
        WHEN key_bbref IS NULL THEN 'no_bbref'
        WHEN stints = 0 THEN 'no_stint'
        ELSE 'linked' END AS status,
    stints
FROM linked
