SELECT f.*, home_score, away_score, total_runs, open_ou, close_ou, label
FROM {game_features} f JOIN {settled_games} USING (game_pk)
