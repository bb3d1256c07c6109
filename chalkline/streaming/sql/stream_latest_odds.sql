SELECT game_pk, bookmaker, quote_id, quoted_at, total_line, over_price, under_price
FROM {distinct_quotes}
QUALIFY row_number() OVER (
    PARTITION BY game_pk, bookmaker ORDER BY quoted_at DESC, quote_id DESC
) = 1
