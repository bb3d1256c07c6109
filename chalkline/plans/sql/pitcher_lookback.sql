SELECT DISTINCT s.pitcher, s.game_date AS start_date, h.game_pk, at_bat_number, pitch_number,
    (s.game_date - h.game_date)::INT AS days_before, pitch_type, release_speed, events,
    estimated_ba_using_speedangle
FROM {starting_pitchers} s
JOIN {distinct_pitches} h ON h.pitcher = s.pitcher AND s.game_date - h.game_date BETWEEN 1 AND 28
