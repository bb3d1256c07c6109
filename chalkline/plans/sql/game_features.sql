WITH cells AS (
    SELECT game_pk, side || 'p_xba_4weeks' AS feature, xba FROM {pitcher_form}
    UNION ALL
    SELECT game_pk, side || row_number() OVER (PARTITION BY game_pk, side ORDER BY xba DESC), xba
    FROM {lineup_rank} WHERE slot IS NOT NULL
)
SELECT * FROM (SELECT * FROM {game_headers} LEFT JOIN cells USING (game_pk))
PIVOT (max(xba) FOR feature IN (
    'homep_xba_4weeks', 'awayp_xba_4weeks',
    'home1', 'home2', 'home3', 'home4', 'home5', 'home6', 'home7', 'home8', 'home9',
    'home10', 'home11', 'home12', 'home13', 'home14', 'home15', 'home16', 'home17', 'home18',
    'away1', 'away2', 'away3', 'away4', 'away5', 'away6', 'away7', 'away8', 'away9',
    'away10', 'away11', 'away12', 'away13', 'away14', 'away15', 'away16', 'away17', 'away18'
))
