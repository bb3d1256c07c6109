SELECT game_pk, max(post_home_score) AS home_score, max(post_away_score) AS away_score,
    max(post_home_score) + max(post_away_score) AS total_runs
FROM {corrected_pitches} WHERE played_on IS NOT NULL GROUP BY ALL
