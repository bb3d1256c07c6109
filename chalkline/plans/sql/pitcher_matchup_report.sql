WITH p AS {scan_pitcher},
met AS (
    SELECT request_id, pitcher, batter, count(DISTINCT (game_date, at_bat_number)) AS total_abs
    FROM p GROUP BY ALL
),
faced AS (SELECT request_id, pitcher, sum(total_abs) AS pa FROM met GROUP BY ALL),
struck AS (
    SELECT request_id, pitcher, count(*) FILTER (events = 'strikeout') AS strikeouts
    FROM p GROUP BY ALL
),
outcomes AS (
    SELECT request_id, pitcher, batter, events, count(*) AS event_count
    FROM p WHERE events IS NOT NULL GROUP BY ALL
)
SELECT outcomes.*, total_abs, event_count / total_abs AS pct, strikeouts, strikeouts / pa AS k_rate,
    strikeouts / sum(total_abs) OVER (PARTITION BY request_id, pitcher) AS k_rate_legacy
FROM outcomes
JOIN met USING (request_id, pitcher, batter)
JOIN faced USING (request_id, pitcher)
JOIN struck USING (request_id, pitcher)
