-- Every played game with the lines and prices of its last odds entry.
SELECT g.*, open_ou, close_ou, over_price, under_price,
    CASE sign(total_runs - close_ou) WHEN 1 THEN 'over' WHEN -1 THEN 'under' WHEN 0 THEN 'push' END
        AS label
FROM {game_results} g LEFT JOIN {ingest_odds} o ON o.game_pk = g.game_pk AND status <> 'superseded'
