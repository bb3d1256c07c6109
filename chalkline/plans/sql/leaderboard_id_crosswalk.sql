WITH lines AS (
    SELECT season, idfg, string_split(name, ' ')[1] AS name_first,
        string_split(name, ' ')[2] AS name_last
    FROM season_batting
),
routes AS (
    SELECT *,
        coalesce((
            SELECT list_sort(list(DISTINCT key_mlbam)) FROM player_register
            WHERE key_mlbam <> -1 AND key_fangraphs <> -1 AND key_fangraphs = l.idfg
        ), []) AS by_id,
        coalesce((
            SELECT list_sort(list(DISTINCT key_mlbam)) FROM player_register r
            WHERE key_mlbam <> -1 AND lower(r.name_first) = lower(l.name_first)
                AND lower(r.name_last) = lower(l.name_last)
        ), []) AS by_name
    FROM lines l
)
SELECT season, idfg, name_first, name_last, len(by_id) AS id_matches, len(by_name) AS name_matches,
    CASE WHEN len(by_id) = 1 THEN by_id[1]
        WHEN len(by_id) = 0 AND len(by_name) = 1 THEN by_name[1] END AS key_mlbam,
    len(by_id) > 0 AND by_id = by_name AS routes_agree
FROM routes
