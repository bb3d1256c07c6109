WITH entries AS (
    SELECT odds_id,
        try_cast(regexp_extract(source_file, '(\d\d\d\d)\.[^.]*$', 1) AS INT) AS season,
        game_pk, game_date, home_team, away_team,
        coalesce(if(isnan(openou), NULL, openou), if(isnan(open_ou), NULL, open_ou)) AS open_ou,
        coalesce(if(isnan(closeou), NULL, closeou), if(isnan(close_ou), NULL, close_ou))
            AS close_ou,
        over_price, under_price
    FROM odds
)
SELECT *,
    CASE WHEN game_pk IS NULL THEN 'no_game'
        WHEN odds_id < max(odds_id) OVER (PARTITION BY game_pk) THEN 'superseded'
        WHEN close_ou IS NULL THEN 'no_line'
        ELSE 'current' END AS status
FROM entries
