WITH complete AS {game_features},
timely AS (
    WITH pitches AS (
        SELECT * FROM main.pitches
        WHERE CAST(timezone('UTC', published_at) AS DATE) <= game_date + 1
    )
    SELECT * FROM {game_features}
),
moved AS (
    SELECT game_pk
    FROM (UNPIVOT complete ON COLUMNS('\d') INTO NAME feature VALUE xba) n
    FULL JOIN (UNPIVOT timely ON COLUMNS('\d') INTO NAME feature VALUE xba) o
        USING (game_pk, feature)
    WHERE coalesce(abs(n.xba - o.xba) > 1e-9, true)
)
SELECT *,
    CASE WHEN game_pk NOT IN (SELECT game_pk FROM timely) THEN 'inserted'
        WHEN game_pk IN (SELECT game_pk FROM moved) THEN 'updated'
        ELSE 'same' END AS change
FROM complete
