SELECT * FROM (SELECT DISTINCT * FROM {scan_register})
WHERE key_mlbam <> -1 AND key_fangraphs IS DISTINCT FROM -1
QUALIFY count(*) OVER (PARTITION BY key_mlbam) = 1
