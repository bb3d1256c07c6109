SELECT g.game_pk, innings AS inning, total_runs, close_ou, at_bat_number AS over_at_bat,
    pitch_number AS over_pitch
FROM {settled_games} g
LEFT JOIN pitches p ON p.game_pk = g.game_pk AND post_home_score + post_away_score > close_ou
QUALIFY row_number() OVER (PARTITION BY g.game_pk ORDER BY at_bat_number, pitch_number) = 1
