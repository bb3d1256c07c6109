SELECT pitcher, batter, count(DISTINCT (game_date, at_bat_number)) AS total_abs
FROM pitches GROUP BY ALL
