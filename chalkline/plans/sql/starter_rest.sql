WITH earlier AS (
    SELECT s.*, (s.game_date - h.game_date)::INT AS age,
        min(s.game_date - h.game_date) OVER (PARTITION BY s.game_pk, side) AS youngest,
        if(pitch_type IN ('FF', 'FT', 'SI'), release_speed, NULL) AS speed
    FROM {starting_pitchers} s
    LEFT JOIN {distinct_pitches} h ON h.pitcher = s.pitcher AND h.game_date < s.game_date
)
SELECT game_pk, side, game_date, pitcher, min(age) AS days_since_outing,
    nullif(count(*) FILTER (age = youngest), 0) AS last_pitches,
    avg(speed) FILTER (age = youngest) AS last_speed,
    last_speed - avg(speed) FILTER (age <= 28) AS speed_change
FROM earlier GROUP BY game_pk, side, game_date, pitcher
