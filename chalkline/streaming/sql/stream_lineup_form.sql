WITH cards AS {current_cards},
sides AS (
    SELECT game_pk, side, posted_at, max(game_date) AS game_date,
        max(player) FILTER (slot = 0) AS starter
    FROM cards GROUP BY ALL
),
announced AS (
    SELECT DISTINCT game_pk, side, if(slot = 0, 'pitcher', 'batter') AS role, player
    FROM cards WHERE slot BETWEEN 0 AND 9
),
form AS (
    SELECT a.*, median(xba) AS xba
    FROM announced a JOIN sides s USING (game_pk, side)
    JOIN {player_pitches} h
        ON h.role = a.role AND h.player = a.player AND s.game_date - h.game_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT game_pk, side, posted_at, starter, max(xba) FILTER (role = 'pitcher') AS starter_xba,
    count(xba) FILTER (role = 'batter') AS batters, avg(xba) FILTER (role = 'batter') AS lineup_xba
FROM sides LEFT JOIN form USING (game_pk, side) GROUP BY ALL
