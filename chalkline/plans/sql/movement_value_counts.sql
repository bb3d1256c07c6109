SELECT pitcher, CAST(row_number() OVER (PARTITION BY pitcher ORDER BY pfx_z) AS INT) AS place,
    if(pfx_z = 0, 0, pfx_z) AS pfx_z, count(*) AS pitch_count
FROM {distinct_pitches} WHERE pfx_z IS NOT NULL GROUP BY pitcher, pfx_z
