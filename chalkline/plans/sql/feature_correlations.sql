WITH features AS (
    SELECT unnest(
        ['homep_xba_4weeks', 'awayp_xba_4weeks']
            || ['home' || slot FOR slot IN range(1, 19)]
            || ['away' || slot FOR slot IN range(1, 19)]
    ) AS feature
),
wanted AS (SELECT feature, unnest(['total_runs', 'margin']) AS target FROM features),
pairs AS (
    SELECT feature, x, unnest(['total_runs', 'margin']) AS target,
        unnest([total_runs, total_runs - close_ou]) AS y
    FROM (UNPIVOT {label_totals} ON COLUMNS('\d') INTO NAME feature VALUE x)
)
SELECT feature, target, count(x) AS games,
    if(count(x) >= 3 AND max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9, corr(x, y), NULL)
        AS correlation
FROM wanted LEFT JOIN (FROM pairs WHERE y IS NOT NULL) USING (feature, target) GROUP BY ALL
