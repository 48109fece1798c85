WITH starts AS (
    SELECT *, make_date(ano, mes, 1) AS dia,
        lag(t) OVER (PARTITION BY doenca, codigo_municipio ORDER BY t) IS DISTINCT FROM t - 1
            AS fresh
    FROM monthly_cases
    WHERE casos >= 10
),
runs AS (
    SELECT *, count_if(fresh) OVER (PARTITION BY doenca, codigo_municipio ORDER BY t) AS run
    FROM starts
)
SELECT doenca, codigo_municipio, min(dia) AS inicio, max(dia) AS fim,
    first(dia ORDER BY runs.casos DESC, dia) AS pico, count(*)::INT AS meses,
    sum(runs.casos)::BIGINT AS casos, max(runs.casos) AS casos_pico
FROM runs
GROUP BY doenca, codigo_municipio, run
