SELECT d.batter, d.game_date AS as_of, d.side, game_pk, at_bat_number, pitch_number,
    (d.game_date - h.game_date)::INT AS days_before, pitch_type, release_speed, events,
    estimated_ba_using_speedangle
FROM (SELECT DISTINCT batter, game_date, side FROM {game_batters}) d
JOIN {distinct_pitches} h ON h.batter = d.batter AND d.game_date - h.game_date BETWEEN 1 AND 28
