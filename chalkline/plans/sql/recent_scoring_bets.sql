-- One graded bet per game, on the side of the mean total of both teams' recent games.
WITH games AS {settled_games},
forecasts AS (
    SELECT g.*, avg(h.total_runs) AS forecast
    FROM games g JOIN games h ON h.game_date BETWEEN g.game_date - 28 AND g.game_date - 1
    WHERE list_has_any([g.home_team, g.away_team], [h.home_team, h.away_team])
    GROUP BY ALL
),
bets AS (
    SELECT *, if(forecast > close_ou, 'over', 'under') AS bet,
        if(forecast > close_ou, over_price, under_price) AS price
    FROM forecasts WHERE forecast <> close_ou
)
SELECT game_pk, game_date, season,
    CASE WHEN label = 'push' THEN 0
        WHEN label <> bet THEN -1
        WHEN price > 0 THEN price / 100
        ELSE 100 / -price END AS earned
FROM bets WHERE abs(price) >= 100
