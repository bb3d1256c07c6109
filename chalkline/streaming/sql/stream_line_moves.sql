SELECT quote_id, game_pk, bookmaker, quoted_at,
    lag(total_line) OVER (PARTITION BY game_pk, bookmaker ORDER BY quoted_at, quote_id)
        AS previous_line,
    total_line, total_line - previous_line AS move, quoted_at >= starts_at AS in_play
FROM {distinct_quotes} WHERE total_line IS NOT NULL
QUALIFY total_line <> previous_line
