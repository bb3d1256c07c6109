WITH offers AS (
    SELECT * FROM {closing_quotes} offer
    WHERE NOT EXISTS (
        FROM {distinct_quotes} later
        WHERE (later.game_pk, later.bookmaker) = (offer.game_pk, offer.bookmaker)
            AND later.quoted_at < later.starts_at
            AND (later.quoted_at, later.quote_id) > (offer.quoted_at, offer.quote_id)
    )
),
overs AS (
    SELECT game_pk, bookmaker AS over_bookmaker, total_line AS over_line, over_price
    FROM offers WHERE over_earns IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_pk ORDER BY total_line, over_earns DESC, bookmaker
    ) = 1
),
unders AS (
    SELECT game_pk, bookmaker AS under_bookmaker, total_line AS under_line, under_price
    FROM offers WHERE under_earns IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_pk ORDER BY total_line DESC, under_earns DESC, bookmaker
    ) = 1
)
SELECT *, under_line - over_line AS middle
FROM (SELECT DISTINCT game_pk FROM offers)
LEFT JOIN overs USING (game_pk)
LEFT JOIN unders USING (game_pk)
