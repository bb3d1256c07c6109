WITH quotes AS {distinct_quotes},
openings AS (
    SELECT *, lag(total_line) OVER in_order AS line_before FROM quotes
    WINDOW in_order AS (PARTITION BY game_pk, bookmaker ORDER BY quoted_at, quote_id)
    QUALIFY total_line IS NULL AND (line_before IS NOT NULL OR row_number() OVER in_order = 1)
)
SELECT o.quote_id, o.game_pk, o.bookmaker, o.quoted_at AS suspended_at, e.quoted_at AS resumed_at,
    line_before, e.total_line AS line_after
FROM openings o
LEFT JOIN quotes e ON e.game_pk = o.game_pk AND e.bookmaker = o.bookmaker
    AND e.total_line IS NOT NULL AND (e.quoted_at, e.quote_id) > (o.quoted_at, o.quote_id)
QUALIFY row_number() OVER (PARTITION BY o.quote_id ORDER BY e.quoted_at, e.quote_id) = 1
