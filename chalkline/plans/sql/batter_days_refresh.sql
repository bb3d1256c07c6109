WITH corrected AS (
    SELECT game_date, batter, count(DISTINCT at_bat_number) AS at_bats,
        coalesce(median(estimated_ba_using_speedangle), 0) AS xba
    FROM {pitch_store_upsert} GROUP BY ALL
)
SELECT game_date, batter, o.at_bats AS old_at_bats, o.xba AS old_xba, n.at_bats, n.xba,
    CASE WHEN o.at_bats IS NULL THEN 'inserted'
        WHEN n.at_bats IS NULL THEN 'deleted'
        WHEN o.at_bats <> n.at_bats OR abs(o.xba - n.xba) > 1e-9 THEN 'updated'
        ELSE 'same' END AS change
FROM {batter_day_metrics} o FULL JOIN corrected n USING (game_date, batter)
