SELECT pitcher,
    CAST(row_number() OVER (
        PARTITION BY pitcher
        ORDER BY game_date DESC, game_pk DESC, at_bat_number DESC, pitch_number DESC
    ) AS INT) AS place,
    game_date, game_pk, at_bat_number, pitch_number, batter, pitch_type, release_speed, description,
    events
FROM {distinct_pitches}
QUALIFY place <= 4
