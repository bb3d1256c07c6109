-- Every valid record with its release; the initial register has a null release.
SELECT *, NULL::DATE AS released_on FROM {clean_register}
UNION ALL
SELECT * FROM (
    SELECT DISTINCT * REPLACE (
        if(isnan(mlb_played_first), NULL, mlb_played_first) AS mlb_played_first,
        if(isnan(mlb_played_last), NULL, mlb_played_last) AS mlb_played_last
    )
    FROM register_updates
)
WHERE key_mlbam <> -1 AND key_fangraphs IS DISTINCT FROM -1
QUALIFY count(*) OVER (PARTITION BY key_mlbam, released_on) = 1
