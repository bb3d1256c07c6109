SELECT quote_id, q.game_pk, quoted_at, total_line, p.inning AS known_inning,
    post_home_score + post_away_score AS known_runs, total_runs AS final_runs,
    CASE sign(total_runs - total_line)
        WHEN 1 THEN 'over' WHEN -1 THEN 'under' WHEN 0 THEN 'push' END AS label
FROM {distinct_quotes} q
LEFT JOIN {distinct_pitches} p ON p.game_pk = q.game_pk AND published_at <= quoted_at
LEFT JOIN {game_results} g ON g.game_pk = q.game_pk
WHERE total_line IS NOT NULL AND quoted_at >= starts_at
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY at_bat_number DESC, pitch_number DESC) = 1
