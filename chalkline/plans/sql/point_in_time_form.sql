-- A version of a pitch counts at a moment if it had come by then and no later version had.
WITH versions AS (
    SELECT game_pk, at_bat_number, pitch_number, game_date, batter, pitcher, xba,
        published_at AS came, 0 AS place
    FROM {distinct_pitches}
    UNION
    SELECT game_pk, at_bat_number, pitch_number, game_date, batter, pitcher,
        if(withdrawn OR isnan(estimated_ba_using_speedangle), NULL, estimated_ba_using_speedangle),
        revised_at, dense_rank() OVER (ORDER BY revised_at, revision_id)
    FROM pitch_revisions
),
outdated AS (
    SELECT v.*, min(later.came) AS outdated_at
    FROM versions v LEFT JOIN versions later ON later.game_pk = v.game_pk AND later.place > v.place
        AND later.at_bat_number = v.at_bat_number AND later.pitch_number = v.pitch_number
    WHERE v.xba IS NOT NULL GROUP BY ALL
),
seen AS (
    SELECT *, unnest([pitcher, batter]) AS player, unnest([true, false]) AS threw FROM outdated
),
cards AS (
    SELECT DISTINCT * FROM lineup_cards
    QUALIFY posted_at = max(posted_at) OVER (PARTITION BY game_pk, side)
),
paired AS (
    SELECT c.game_pk, side, slot, c.player, posted_at, if(outdated_at IS NULL, xba, NULL) AS final,
        if(came <= posted_at AND coalesce(outdated_at > posted_at, true), xba, NULL) AS known
    FROM cards c LEFT JOIN seen s
        ON s.player = c.player AND threw = (slot = 0) AND c.game_date - s.game_date BETWEEN 1 AND 28
    WHERE slot BETWEEN 0 AND 9 AND c.player IS NOT NULL
)
SELECT game_pk, side, slot, player, posted_at, count(known) AS known_count,
    median(known) AS known_xba, count(final) AS final_count, median(final) AS final_xba
FROM paired GROUP BY ALL
