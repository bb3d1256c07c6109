WITH books AS (
    SELECT game_pk, first(total_line ORDER BY quoted_at, quote_id) AS opening,
        last(total_line ORDER BY quoted_at, quote_id) AS closing
    FROM {distinct_quotes} WHERE total_line IS NOT NULL AND quoted_at < starts_at
    GROUP BY game_pk, bookmaker
)
SELECT game_pk, count(*) AS bookmakers, median(opening) AS open_line, median(closing) AS close_line,
    min(closing) AS lowest_close, max(closing) AS highest_close
FROM books GROUP BY ALL
