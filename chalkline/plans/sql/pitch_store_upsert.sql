WITH deciding AS (
    SELECT * FROM pitch_revisions
    QUALIFY row_number() OVER (
        PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY revised_at DESC, revision_id DESC
    ) = 1
)
SELECT game_pk, at_bat_number, pitch_number, game_date, batter, pitcher, pitch_type, events,
    if(isnan(estimated_ba_using_speedangle), NULL, estimated_ba_using_speedangle)
        AS estimated_ba_using_speedangle, revision_id
FROM deciding WHERE NOT withdrawn
UNION ALL
SELECT game_pk, at_bat_number, pitch_number, game_date, batter, pitcher, pitch_type, events,
    xba, NULL
FROM {distinct_pitches} ANTI JOIN deciding USING (game_pk, at_bat_number, pitch_number)
