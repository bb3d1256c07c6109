SELECT batter, game_date + days::INT AS as_of,
    count(DISTINCT (game_date, at_bat_number)) AS window_pa, count(xba) AS xba_count,
    median(xba) AS xba
FROM (SELECT *, unnest(range(1, 29)) AS days FROM {distinct_pitches}) GROUP BY ALL
