SELECT game_date, batter, count(DISTINCT at_bat_number) AS at_bats, coalesce(median(xba), 0) AS xba
FROM {distinct_pitches} GROUP BY ALL
