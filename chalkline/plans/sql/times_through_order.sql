WITH plays AS (
    SELECT *,
        least(row_number() OVER (
            PARTITION BY game_pk, side, batter ORDER BY at_bat_number, pitch_number
        ), 3)::INT AS turn
    FROM (SELECT *, pitching_side AS side FROM {distinct_pitches})
    SEMI JOIN {starting_pitchers} USING (game_pk, side, pitcher)
    WHERE NOT regexp_matches(events, '^(caught_stealing|pickoff|stolen_base)')
)
SELECT season, pitcher, turn, count(*) AS pa, avg((events = 'strikeout')::INT) AS k_rate,
    sum(coalesce(woba_value, 0)) FILTER (woba_denom > 0)
        / sum(woba_denom) FILTER (woba_denom > 0) AS woba,
    sum(coalesce(estimated_woba_using_speedangle, woba_value, 0)) FILTER (woba_denom > 0)
        / sum(woba_denom) FILTER (woba_denom > 0) AS xwoba
FROM plays GROUP BY ALL
