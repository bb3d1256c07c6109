WITH games AS (
    SELECT game_pk, game_date, home_team, away_team, game_year AS season, game_type,
        max(post_home_score) AS home_score, max(post_away_score) AS away_score,
        max(post_home_score) + max(post_away_score) AS total_runs, max(inning) AS innings
    FROM pitches GROUP BY ALL
)
SELECT *,
    CASE WHEN home_score > away_score THEN home_team
        WHEN away_score > home_score THEN away_team END AS winner
FROM games
