-- Each bookmaker's last priced quote before a game, with what a winning stake of 1 earns.
SELECT *,
    CASE WHEN over_price >= 100 THEN over_price / 100
        WHEN over_price <= -100 THEN 100 / -over_price END AS over_earns,
    CASE WHEN under_price >= 100 THEN under_price / 100
        WHEN under_price <= -100 THEN 100 / -under_price END AS under_earns
FROM {distinct_quotes} WHERE total_line IS NOT NULL AND quoted_at < starts_at
QUALIFY row_number() OVER (
    PARTITION BY game_pk, bookmaker ORDER BY quoted_at DESC, quote_id DESC
) = 1
