SELECT 'register_load' AS job, count(*) AS row_count FROM {register_load}
UNION ALL SELECT 'pitch_store_load', count(*) FROM {distinct_pitches}
UNION ALL SELECT 'ingest_odds', count(*) FROM odds
UNION ALL SELECT 'batter_table', count(*) FROM {batter_table}
UNION ALL SELECT 'game_features', count(DISTINCT game_pk) FROM pitches
UNION ALL SELECT 'label_totals', count(DISTINCT game_pk) FROM pitches
