WITH ordered AS (
    SELECT *, row_number() OVER falling AS i, sum(casos) OVER falling - casos AS before,
        count(*) OVER whole AS n, sum(casos) OVER whole AS total
    FROM yearly_cases
    WINDOW whole AS (PARTITION BY doenca, ano),
        falling AS (PARTITION BY doenca, ano ORDER BY casos DESC, codigo_municipio)
)
SELECT doenca, ano, n AS municipios, total::BIGINT AS casos,
    count(*) FILTER (5 * before < 4 * total) AS municipios_80,
    sum((n + 1 - 2 * i) * ordered.casos) / (n * total) AS gini
FROM ordered
GROUP BY doenca, ano, n, total
