SELECT season, idfg, team, name, g, gs, ip, tbf, so, so / nullif(tbf, 0) AS k_rate,
    CAST(row_number() OVER (
        PARTITION BY season, team ORDER BY tbf DESC NULLS LAST, idfg
    ) AS INT) AS staff_rank
FROM {season_pitching} WHERE team <> '- - -'
