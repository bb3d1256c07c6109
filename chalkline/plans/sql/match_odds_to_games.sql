WITH counted AS (
    SELECT odds_id, o.game_pk AS entered, count(g.game_pk) AS candidates, min(g.game_pk) AS found,
        bool_or(g.game_pk = o.game_pk) AS is_confirmed
    FROM odds o
    LEFT JOIN {game_headers} g ON g.game_date = o.game_date
        AND lower(trim(g.home_team, ' ')) = lower(trim(o.home_team, ' '))
        AND lower(trim(g.away_team, ' ')) = lower(trim(o.away_team, ' '))
    GROUP BY ALL
)
SELECT odds_id, coalesce(entered, if(candidates = 1, found, NULL)) AS game_pk, candidates,
    CASE WHEN entered IS NOT NULL THEN if(is_confirmed, 'confirmed', 'unconfirmed')
        WHEN candidates = 0 THEN 'unmatched'
        WHEN candidates = 1 THEN 'matched'
        ELSE 'ambiguous' END AS status
FROM counted
