WITH records AS (
    SELECT *, struct_pack(
        name_last, name_first, key_retro, key_bbref, key_fangraphs,
        mlb_played_first, mlb_played_last
    ) AS record
    FROM {register_history}
),
changes AS (
    SELECT * EXCLUDE (record) FROM records
    QUALIFY record IS DISTINCT FROM
        lag(record) OVER (PARTITION BY key_mlbam ORDER BY released_on NULLS FIRST)
)
SELECT * EXCLUDE (released_on), CAST(count(*) OVER (PARTITION BY key_mlbam) AS INT) AS versions,
    released_on AS changed_on
FROM changes
QUALIFY row_number() OVER (PARTITION BY key_mlbam ORDER BY released_on DESC NULLS LAST) = 1
