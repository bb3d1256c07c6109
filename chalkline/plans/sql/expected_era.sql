WITH allowed AS (
    SELECT season, pitcher, sum(woba_denom) AS batters_faced,
        sum(coalesce(estimated_woba_using_speedangle, woba_value, 0)) / sum(woba_denom) AS xwoba
    FROM {distinct_pitches} WHERE woba_denom > 0 GROUP BY ALL
),
lines AS (
    SELECT season, idfg, er, 3 * floor(ip) + round(10 * (ip - floor(ip))) AS outs
    FROM {season_pitching} WHERE er IS NOT NULL AND ip IS NOT NULL
),
league AS (
    SELECT season, 27 * sum(er) / nullif(sum(outs), 0) AS league_era FROM lines GROUP BY ALL
),
rated AS (
    SELECT a.*, league_era,
        league_era * pow(xwoba, 2) * sum(batters_faced) OVER whole_season
            / nullif(sum(pow(xwoba, 2) * batters_faced) OVER whole_season, 0) AS xera,
        27 * er / nullif(outs, 0) AS era
    FROM allowed a
    LEFT JOIN league ON league.season = a.season
    LEFT JOIN {clean_register} ON key_mlbam = pitcher
    LEFT JOIN lines ON lines.season = a.season AND idfg = key_fangraphs
    WINDOW whole_season AS (PARTITION BY a.season)
)
SELECT *, era - xera AS era_minus_xera FROM rated
