SELECT pitcher, game_date, pitch_type, description, count(*) AS pitch_count
FROM {distinct_pitches} WHERE pitch_type IS NOT NULL AND description IS NOT NULL GROUP BY ALL
