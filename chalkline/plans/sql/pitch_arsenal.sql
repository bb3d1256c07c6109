WITH p AS (
    SELECT *, count(*) OVER (PARTITION BY season, pitcher) AS thrown,
        avg(pfx_x) OVER (PARTITION BY season, pitch_type) AS usual_x,
        avg(pfx_z) OVER (PARTITION BY season, pitch_type) AS usual_z
    FROM {distinct_pitches} WHERE pitch_type IS NOT NULL
)
SELECT season, pitcher, pitch_type, count(*) AS pitch_count, count(*) / max(thrown) AS usage,
    avg(release_speed) AS velocity, avg(release_spin) AS spin, avg(release_extension) AS extension,
    12 * avg(pfx_x) AS move_x, 12 * avg(pfx_z) AS move_z,
    12 * avg(pfx_x - usual_x) AS move_x_vs_avg, 12 * avg(pfx_z - usual_z) AS move_z_vs_avg
FROM p GROUP BY ALL
