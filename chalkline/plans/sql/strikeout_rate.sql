WITH pairs AS (
    SELECT season, pitcher, count(*) FILTER (events = 'strikeout') AS strikeouts,
        count(DISTINCT (game_date, at_bat_number)) AS met, count(DISTINCT events) AS kinds
    FROM {distinct_pitches} GROUP BY season, pitcher, batter
),
totals AS (
    SELECT season, pitcher, sum(strikeouts)::BIGINT AS strikeouts, sum(met)::BIGINT AS pa,
        sum(met * kinds)::BIGINT AS legacy_pa
    FROM pairs GROUP BY ALL
)
SELECT *, strikeouts / pa AS k_rate, strikeouts / nullif(legacy_pa, 0) AS k_rate_legacy,
    printf('%.3f', round_even(1000 * strikeouts / pa, 0) / 1000) AS k_rate_text,
    printf('%.3f', round_even(1000 * strikeouts / nullif(legacy_pa, 0), 0) / 1000)
        AS k_rate_legacy_text
FROM totals
