SELECT s.game_pk, side, s.game_date, s.pitcher, s.game_date - 28 AS first_day,
    s.game_date - 1 AS last_day, count(h.pitcher) AS history_pitches, count(xba) AS xba_count,
    median(xba) AS xba
FROM {starting_pitchers} s
LEFT JOIN {distinct_pitches} h
    ON h.pitcher = s.pitcher AND h.game_date BETWEEN s.game_date - 28 AND s.game_date - 1
GROUP BY ALL
