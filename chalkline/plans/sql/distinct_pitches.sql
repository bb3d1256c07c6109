-- One row per pitch, with NaN as null and both sides named.
WITH measured AS (
    SELECT struct_pack(
            game_pk, at_bat_number, pitch_number, game_date, season := game_year, game_type,
            home_team, away_team, inning, inning_topbot, batter, pitcher, stand, p_throws,
            outs_when_up, on_1b, on_2b, on_3b, pitch_type, type, description, events,
            launch_speed_angle, bat_score, post_home_score, post_away_score, post_bat_score,
            published_at
        ) AS pitch,
        release_speed, release_spin, release_extension, pfx_x, pfx_z, launch_speed, launch_angle,
        estimated_ba_using_speedangle, estimated_woba_using_speedangle,
        woba_value, woba_denom, babip_value, iso_value
    FROM pitches
)
SELECT *, estimated_ba_using_speedangle AS xba,
    if(inning_topbot = 'Bot', 'home', 'away') AS batting_side,
    if(inning_topbot = 'Top', 'home', 'away') AS pitching_side,
    if(inning_topbot = 'Bot', home_team, away_team) AS batting_team,
    if(inning_topbot = 'Top', home_team, away_team) AS pitching_team,
    CAST(timezone('UTC', published_at) AS DATE) > game_date + 1 AS is_late
FROM (
    SELECT DISTINCT pitch.*, if(isnan(COLUMNS(* EXCLUDE pitch)), NULL, COLUMNS(* EXCLUDE pitch))
    FROM measured
)
