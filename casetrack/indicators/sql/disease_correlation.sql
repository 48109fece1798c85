WITH totals AS (
    SELECT doenca, codigo_municipio, sum(casos) AS casos FROM yearly_cases GROUP BY ALL
),
observations AS (
    SELECT doenca, codigo_municipio, ln(1 + coalesce(casos, 0)) AS x
    FROM (
        SELECT codigo_municipio, unnest((SELECT list(DISTINCT doenca) FROM totals)) AS doenca
        FROM (SELECT DISTINCT codigo_municipio FROM totals)
    ) LEFT JOIN totals USING (doenca, codigo_municipio)
),
pairs AS (
    SELECT a.doenca AS doenca_a, b.doenca AS doenca_b,
        count(*) FILTER (a.x > 0 AND b.x > 0) AS municipios_ambas,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS r
    FROM observations a JOIN observations b USING (codigo_municipio)
    WHERE a.doenca < b.doenca
    GROUP BY ALL
)
SELECT * EXCLUDE (r), if(abs(r) < 1e-9, 0, r) AS correlacao FROM pairs
