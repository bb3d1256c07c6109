SELECT game_pk, timezone('UTC', date_trunc('hour', timezone('UTC', quoted_at))) AS window_start,
    count(*) AS quotes, count(DISTINCT bookmaker) AS bookmakers,
    first(total_line ORDER BY quoted_at, quote_id) AS first_line,
    min(total_line) AS low_line, max(total_line) AS high_line,
    last(total_line ORDER BY quoted_at, quote_id) AS last_line
FROM {distinct_quotes} WHERE total_line IS NOT NULL GROUP BY ALL
