SELECT game_pk, batting_side AS side, batter, game_date, batting_team AS team,
    count(DISTINCT at_bat_number) AS pa, count(xba) AS xba_count, coalesce(median(xba), 0) AS xba
FROM {distinct_pitches} GROUP BY ALL
