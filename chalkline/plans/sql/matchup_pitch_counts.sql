SELECT pitcher, batter, count(*) AS pitch_count,
    CAST(row_number() OVER (PARTITION BY pitcher ORDER BY count(*) DESC, batter) AS INT) AS place
FROM {distinct_pitches} GROUP BY pitcher, batter
