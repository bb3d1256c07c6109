WITH games AS (SELECT game_pk, max(game_date) AS game_date FROM lineup_cards GROUP BY ALL),
announced AS (
    SELECT DISTINCT game_pk, side, if(slot = 0, 'pitcher', 'batter') AS role, player
    FROM {current_cards} WHERE slot BETWEEN 0 AND 9
),
form AS (
    SELECT a.*, median(xba) AS xba
    FROM announced a JOIN games g USING (game_pk)
    JOIN {player_pitches} h
        ON h.role = a.role AND h.player = a.player AND g.game_date - h.game_date BETWEEN 1 AND 28
    WHERE xba IS NOT NULL GROUP BY ALL
),
cells AS (
    SELECT game_pk, xba,
        side || if(
            role = 'pitcher',
            'p_xba_4weeks',
            CAST(row_number() OVER (PARTITION BY game_pk, side, role ORDER BY xba DESC) AS TEXT)
        ) AS feature
    FROM form
)
SELECT * FROM (SELECT * FROM games LEFT JOIN cells USING (game_pk))
PIVOT (max(xba) FOR feature IN (
    'homep_xba_4weeks', 'awayp_xba_4weeks',
    'home1', 'home2', 'home3', 'home4', 'home5', 'home6', 'home7', 'home8', 'home9',
    'away1', 'away2', 'away3', 'away4', 'away5', 'away6', 'away7', 'away8', 'away9'
))
