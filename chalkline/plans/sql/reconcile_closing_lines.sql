WITH lines AS (
    SELECT DISTINCT m.game_pk, close_ou AS line
    FROM {match_odds_to_games} m JOIN {ingest_odds} USING (odds_id) WHERE close_ou IS NOT NULL
),
compared AS (
    SELECT game_pk, game_date, count(line) AS sheet_lines, close_line AS market_line,
        first(line ORDER BY abs(line - close_line), line) AS nearest
    FROM {game_headers} LEFT JOIN {closing_line_consensus} USING (game_pk)
    LEFT JOIN lines USING (game_pk) GROUP BY ALL
)
SELECT * EXCLUDE (nearest),
    if(sheet_lines > 1 AND market_line IS NULL, NULL, coalesce(nearest, market_line)) AS close_line,
    CASE WHEN sheet_lines = 0 THEN if(market_line IS NULL, 'missing', 'market_only')
        WHEN sheet_lines > 1 THEN 'conflict'
        WHEN market_line IS NULL THEN 'sheet_only'
        ELSE if(abs(nearest - market_line) <= 1e-9, 'agreed', 'differs') END AS status
FROM compared
