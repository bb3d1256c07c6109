WITH graded AS (
    SELECT *, 1 / (1 + over_earns) AS p_over, 1 / (1 + under_earns) AS p_under
    FROM {closing_quotes} JOIN {game_results} USING (game_pk)
)
SELECT season, bookmaker, count(*) AS games, avg(p_over + p_under - 1) AS margin,
    avg(total_line - total_runs) AS line_bias, avg(abs(total_line - total_runs)) AS line_error,
    avg(pow(p_over / (p_over + p_under) - (total_runs > total_line)::INT, 2))
        FILTER (total_runs <> total_line) AS brier
FROM graded GROUP BY ALL
