WITH p AS (
    SELECT *,
        events NOT IN ('walk', 'intent_walk', 'hit_by_pitch', 'catcher_interf')
            AND NOT regexp_matches(events, '^(sac_|caught_stealing|pickoff)') AS is_at_bat
    FROM {distinct_pitches}
)
SELECT season, batter, count(DISTINCT (game_pk, at_bat_number)) AS pa,
    count(*) FILTER (is_at_bat) AS at_bats,
    sum(coalesce(woba_value, 0)) FILTER (woba_denom > 0)
        / sum(woba_denom) FILTER (woba_denom > 0) AS woba,
    sum(coalesce(estimated_woba_using_speedangle, woba_value, 0)) FILTER (woba_denom > 0)
        / sum(woba_denom) FILTER (woba_denom > 0) AS xwoba,
    avg(coalesce(babip_value, 0)) FILTER (type = 'X' AND events <> 'home_run') AS babip,
    avg(coalesce(iso_value, 0)) FILTER (is_at_bat) AS iso
FROM p GROUP BY ALL
