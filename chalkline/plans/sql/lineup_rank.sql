WITH form AS (
    SELECT b.game_pk, side, b.batter,
        count(DISTINCT (h.game_date, h.at_bat_number)) FILTER (h.batter IS NOT NULL) AS window_pa,
        median(xba) AS xba
    FROM {game_batters} b
    LEFT JOIN {distinct_pitches} h
        ON h.batter = b.batter AND h.game_date BETWEEN b.game_date - 28 AND b.game_date - 1
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_pk, side ORDER BY window_pa DESC) AS place
    FROM form
),
ranked AS (
    SELECT * EXCLUDE (place),
        if(window_pa > 0, avg(place) OVER (PARTITION BY game_pk, side, window_pa), NULL) AS pa_rank
    FROM numbered
),
slots AS (
    SELECT game_pk, side, batter,
        side || row_number() OVER (
            PARTITION BY game_pk, side ORDER BY round(xba, 6) DESC, batter
        ) AS slot
    FROM ranked WHERE pa_rank < 10 AND xba IS NOT NULL
)
SELECT ranked.*, coalesce(pa_rank < 10, false) AS is_top, slot
FROM ranked LEFT JOIN slots USING (game_pk, side, batter)
