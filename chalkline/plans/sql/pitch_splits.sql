WITH splits AS (
    SELECT pitcher,
        unnest(['batter', 'stand', 'stadium', 'month', 'inning', 'game', 'pitch_type']) AS split,
        unnest([
            batter::TEXT, stand, home_team, month(game_date)::TEXT, inning::TEXT, game_pk::TEXT,
            pitch_type
        ]) AS split_value,
        description
    FROM {distinct_pitches}
)
SELECT *, count(*) AS pitch_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher, split, split_value) AS share
FROM splits WHERE split_value IS NOT NULL AND description IS NOT NULL
GROUP BY pitcher, split, split_value, description
