-- Every request with the pitches of its namesakes, in its role and range of days.
WITH served AS (
    SELECT DISTINCT request_id, player_role AS role, key_mlbam AS player,
        try_cast(start_dt AS DATE) AS first_day, try_cast(end_dt AS DATE) AS last_day
    FROM player_requests q JOIN player_register r
        ON lower(q.name_last) = lower(r.name_last) AND lower(q.name_first) = lower(r.name_first)
    WHERE key_mlbam <> -1
        AND regexp_full_match(start_dt, '\d\d\d\d-\d\d?-\d\d?')
        AND regexp_full_match(end_dt, '\d\d\d\d-\d\d?-\d\d?')
)
SELECT role, request_id, game_pk, at_bat_number, pitch_number, game_date, home_team, away_team,
    inning, inning_topbot, batter, pitcher, pitch_type, description, events, pfx_z,
    estimated_ba_using_speedangle
FROM served JOIN {player_pitches} USING (role, player)
WHERE game_date BETWEEN first_day AND last_day
