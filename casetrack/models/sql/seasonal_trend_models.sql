-- The trend is first freed of level and season; the remaining terms are then orthogonal.
WITH filled AS (
    SELECT doenca, codigo_municipio, meses_com_casos, ln(1 + coalesce(casos, 0)) AS y,
        t / 12 - 2019 AS x, cos(2 * pi() * x) AS c, sin(2 * pi() * x) AS s
    FROM (
        SELECT doenca, codigo_municipio, count(*)::INT AS meses_com_casos,
            unnest(range(12 * 2019, 12 * 2026)) AS t
        FROM monthly_cases WHERE ano >= 2019
        GROUP BY doenca, codigo_municipio HAVING count(*) >= 12
    ) LEFT JOIN monthly_cases USING (doenca, codigo_municipio, t)
),
freed AS (
    SELECT *, x - avg(x) OVER w - 2 * c * avg(x * c) OVER w - 2 * s * avg(x * s) OVER w AS u
    FROM filled WINDOW w AS (PARTITION BY doenca, codigo_municipio)
),
sloped AS (
    SELECT *, sum(u * y) OVER w / sum(u * u) OVER w AS tendencia
    FROM freed WINDOW w AS (PARTITION BY doenca, codigo_municipio)
),
fitted AS (
    SELECT *, avg(y - tendencia * x) OVER w AS nivel,
        2 * avg((y - tendencia * x) * c) OVER w AS cosseno,
        2 * avg((y - tendencia * x) * s) OVER w AS seno
    FROM sloped WINDOW w AS (PARTITION BY doenca, codigo_municipio)
),
models AS (
    SELECT doenca, codigo_municipio, meses_com_casos, any_value(nivel) AS nivel,
        any_value(tendencia) AS tendencia, any_value(cosseno) AS cosseno, any_value(seno) AS seno,
        sqrt(avg((y - nivel - tendencia * x - cosseno * c - seno * s) ** 2)) AS erro
    FROM fitted GROUP BY ALL
)
SELECT doenca, codigo_municipio, meses_com_casos,
    if(abs(nivel) < 1e-9, 0, nivel) AS nivel,
    if(abs(tendencia) < 1e-9, 0, tendencia) AS tendencia,
    if(abs(cosseno) < 1e-9, 0, cosseno) AS cosseno,
    if(abs(seno) < 1e-9, 0, seno) AS seno,
    if(erro < 1e-9, 0, erro) AS erro
FROM models
