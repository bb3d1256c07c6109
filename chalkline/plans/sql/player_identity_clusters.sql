WITH RECURSIVE
records AS MATERIALIZED (SELECT row_number() OVER () AS record, * FROM player_register),
ids AS (
    SELECT record, unnest([
        'mlbam ' || nullif(key_mlbam, -1), 'retro ' || nullif(key_retro, ''),
        'bbref ' || nullif(key_bbref, ''), 'fangraphs ' || nullif(key_fangraphs, -1)
    ]) AS id
    FROM records
),
links AS (SELECT DISTINCT a.record, b.record AS other FROM ids a JOIN ids b USING (id)),
reach(key_mlbam, record) AS (
    SELECT key_mlbam, record FROM records WHERE key_mlbam <> -1
    UNION
    SELECT key_mlbam, other FROM reach JOIN links USING (record)
)
SELECT reach.key_mlbam, min(r.key_mlbam) AS person_id, count(DISTINCT r.key_mlbam) AS linked_ids
FROM reach JOIN records r USING (record)
WHERE r.key_mlbam <> -1
GROUP BY reach.key_mlbam
