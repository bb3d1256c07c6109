WITH history AS (
    SELECT b.game_pk, b.side, s.pitcher AS starter, count(DISTINCT h.batter) AS batters_faced,
        count(DISTINCT (h.batter, h.game_date, h.at_bat_number))
            FILTER (h.batter IS NOT NULL) AS pa,
        count(*) FILTER (events = 'strikeout') AS strikeouts, avg(xba) AS mean_xba
    FROM {game_batters} b
    JOIN {starting_pitchers} s ON s.game_pk = b.game_pk AND s.side <> b.side
    LEFT JOIN {distinct_pitches} h
        ON h.pitcher = s.pitcher AND h.batter = b.batter AND h.game_date < b.game_date
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_xba), strikeouts / nullif(pa, 0) AS k_rate, mean_xba FROM history
