SELECT game_pk, at_bat_number, pitch_number, game_date, batter, pitcher, events,
    estimated_ba_using_speedangle, published_at, is_late
FROM {distinct_pitches}
