WITH RECURSIVE affected AS (FROM yearly_cases WHERE casos >= 20),
links AS (
    SELECT x.doenca, x.ano, a, b
    FROM neighbours JOIN affected x ON x.codigo_municipio = a
        JOIN affected y ON y.codigo_municipio = b AND y.doenca = x.doenca AND y.ano = x.ano
),
reached AS (
    SELECT doenca, ano, codigo_municipio, codigo_municipio AS origin FROM affected
    UNION
    SELECT doenca, ano, b, origin FROM reached JOIN links USING (doenca, ano)
    WHERE codigo_municipio = a AND origin < b
),
labels AS (SELECT doenca, ano, codigo_municipio, min(origin) AS grupo FROM reached GROUP BY ALL)
SELECT doenca, ano, codigo_municipio, casos, grupo, count(*) OVER cluster AS municipios,
    (sum(casos) OVER cluster)::BIGINT AS casos_grupo
FROM affected JOIN labels USING (doenca, ano, codigo_municipio)
WINDOW cluster AS (PARTITION BY doenca, ano, grupo)
