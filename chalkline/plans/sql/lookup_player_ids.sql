WITH found AS (
    SELECT DISTINCT request_id, key_mlbam, key_retro, key_bbref, key_fangraphs, true AS is_match
    FROM player_requests q JOIN player_register r
        ON lower(q.name_last) = lower(r.name_last) AND lower(q.name_first) = lower(r.name_first)
)
SELECT request_id, count(is_match) OVER (PARTITION BY request_id) AS matches,
    key_mlbam, key_retro, key_bbref, key_fangraphs
FROM player_requests LEFT JOIN found USING (request_id)
