WITH by_disease AS (
    SELECT * EXCLUDE (doenca), unnest([doenca, 'TODOS']) AS doenca FROM gold_located
),
by_year AS (SELECT * EXCLUDE (ano), unnest([ano, 'TODOS']) AS ano FROM by_disease),
by_area AS (SELECT *, unnest(['BR', regiao, uf]) AS area FROM by_year)
SELECT doenca, ano, area, sum(casos_ano)::BIGINT AS total_casos,
    count(DISTINCT codigo_municipio) FILTER (casos_ano > 0) AS municipios
FROM by_area
WHERE area IS NOT NULL
GROUP BY ALL
