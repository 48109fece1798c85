WITH baselines AS (
    SELECT doenca, codigo_municipio, this.ano, mes, this.casos,
        list_sort(list(coalesce(past.casos, 0))) AS baseline
    FROM (
        SELECT *, t - 12 * unnest(range(1, 6)) AS earlier FROM monthly_cases WHERE ano >= 2012
    ) this
        LEFT JOIN (SELECT *, t AS earlier FROM monthly_cases) past
        USING (doenca, codigo_municipio, mes, earlier)
    GROUP BY ALL
)
SELECT * EXCLUDE (baseline), baseline[2] AS q1, baseline[3] AS mediana, baseline[4] AS q3,
    CASE WHEN casos > q3 THEN 'epidemia' WHEN casos > mediana THEN 'alerta'
        WHEN casos >= q1 THEN 'seguranca' ELSE 'exito' END AS faixa
FROM baselines
