-- Both versions of every table as rows of key, exact values and doubles, then compared by key.
WITH players AS (
    SELECT false AS is_new, * FROM {register_load}
    UNION ALL SELECT true, * EXCLUDE (versions, changed_on) FROM {register_upsert}
),
thrown AS (
    SELECT false AS is_new, * FROM {distinct_pitches}
    UNION ALL BY NAME SELECT true AS is_new, * FROM {corrected_pitches}
),
batters AS (
    SELECT false AS is_new, * FROM {batter_table}
    UNION ALL
    SELECT true, * FROM {batter_table distinct_pitches=corrected_pitches clean_register=register_upsert}
),
labelled AS (
    SELECT *, list_value(*COLUMNS('^(home|away)(p_xba_4weeks|[0-9]+)$')) AS features
    FROM (SELECT false AS is_new, * FROM {label_totals} UNION ALL SELECT true, * FROM {corrected_labels})
),
versions AS (
    SELECT 'register_load' AS job, is_new, key_mlbam::TEXT AS id,
        (name_last, name_first, key_retro, key_bbref, key_fangraphs)::TEXT AS exact,
        [mlb_played_first, mlb_played_last] AS doubles
    FROM players
    UNION ALL
    SELECT 'pitch_store_load', is_new, (game_pk, at_bat_number, pitch_number)::TEXT,
        (game_date, batter, pitcher, pitch_type, events)::TEXT, [xba]
    FROM thrown
    UNION ALL
    SELECT 'batter_table', is_new, (game_date, batter, stint)::TEXT, (teamid, at_bats)::TEXT, [xba]
    FROM batters
    UNION ALL
    SELECT 'game_features', is_new, game_pk::TEXT, '', features FROM labelled
    UNION ALL
    SELECT 'label_totals', is_new, game_pk::TEXT, (home_score, away_score, label)::TEXT, features
    FROM labelled
)
SELECT job, count(b.id) AS row_count, count(*) FILTER (a.id IS NULL) AS inserted,
    count(*) FILTER (
        a.id = b.id AND (a.exact <> b.exact OR list_bool_or([
            (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 1e-9
            FOR pair IN list_zip(a.doubles, b.doubles)
        ]))
    ) AS updated,
    count(*) FILTER (b.id IS NULL) AS deleted
FROM (FROM versions WHERE NOT is_new) a FULL JOIN (FROM versions WHERE is_new) b USING (job, id)
GROUP BY job
