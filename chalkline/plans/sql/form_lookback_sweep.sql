WITH p AS {player_pitches},
days AS (
    SELECT *, unnest([7, 14, 28, 56, 365]) AS lookback_days
    FROM (SELECT DISTINCT role, player, game_date FROM p)
)
SELECT d.*, count(xba) AS xba_count, median(xba) AS xba
FROM days d
LEFT JOIN p h ON h.role = d.role AND h.player = d.player AND h.xba IS NOT NULL
    AND h.game_date BETWEEN d.game_date - lookback_days AND d.game_date - 1
GROUP BY ALL
