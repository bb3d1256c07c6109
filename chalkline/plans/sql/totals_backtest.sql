WITH days AS (
    SELECT game_date, count(*) AS bets, count(*) FILTER (earned > 0) AS wins,
        count(*) FILTER (earned < 0) AS losses, count(*) FILTER (earned = 0) AS pushes,
        sum(earned) AS profit, sum(sum(earned)) OVER (ORDER BY game_date) AS cumulative_profit
    FROM {recent_scoring_bets} GROUP BY game_date
)
SELECT *,
    greatest(max(cumulative_profit) OVER (ORDER BY game_date), 0) - cumulative_profit AS drawdown
FROM days
