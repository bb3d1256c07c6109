WITH lines AS (
    SELECT *, (SELECT min(key_mlbam) FROM {clean_register} WHERE key_fangraphs = idfg) AS batter
    FROM {qualified_batters}
)
SELECT l.season, idfg, name, team, pa, war, l.batter,
    count(DISTINCT (game_pk, at_bat_number)) FILTER (game_pk IS NOT NULL) AS tracked_pa,
    median(xba) AS xba,
    avg(coalesce(babip_value, 0)) FILTER (type = 'X' AND events <> 'home_run') AS babip
FROM lines l
LEFT JOIN {distinct_pitches} p ON p.batter = l.batter AND p.season = l.season AND game_type = 'R'
GROUP BY ALL
