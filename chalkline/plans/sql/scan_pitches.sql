SELECT game_pk, at_bat_number, pitch_number, game_date, home_team, away_team, inning, inning_topbot,
    batter, pitcher, pitch_type, description, events, pfx_z, estimated_ba_using_speedangle
FROM {distinct_pitches}
WHERE game_date BETWEEN DATE '2017-07-04' AND DATE '2017-08-04'
