SELECT * REPLACE (
    if(isnan(mlb_played_first), NULL, mlb_played_first) AS mlb_played_first,
    if(isnan(mlb_played_last), NULL, mlb_played_last) AS mlb_played_last
)
FROM player_register
