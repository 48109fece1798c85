WITH areas AS (SELECT codigo_municipio AS b, habitantes FROM yearly_population WHERE ano = 2024),
members AS (
    SELECT a, b, habitantes FROM neighbours JOIN areas USING (b) WHERE a IN (SELECT b FROM areas)
    UNION ALL SELECT b, b, habitantes FROM areas
),
sizes AS (
    SELECT a, count(*) - 1 AS vizinhos, sum(habitantes)::BIGINT AS habitantes_grupo
    FROM members GROUP BY a
)
SELECT doenca, a AS codigo_municipio, sum(if(a = b, c.casos, 0))::BIGINT AS casos, vizinhos,
    sum(c.casos)::BIGINT AS casos_grupo, habitantes_grupo,
    100000 * casos_grupo / habitantes_grupo AS taxa_suavizada
FROM members JOIN sizes USING (a) JOIN yearly_cases c ON c.codigo_municipio = b AND ano = 2024
GROUP BY doenca, a, vizinhos, habitantes_grupo
