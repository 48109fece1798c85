WITH by_year AS (SELECT * EXCLUDE (ano), unnest([ano, 'TODOS']) AS ano FROM gold_located),
by_area AS (SELECT *, unnest(['BR', regiao, uf]) AS area FROM by_year)
SELECT doenca, ano, area,
    row_number() OVER (PARTITION BY doenca, ano, area
        ORDER BY sum(casos_ano) DESC, codigo_municipio, nome_municipio NULLS LAST)::INT AS posicao,
    codigo_municipio, nome_municipio, sum(casos_ano)::BIGINT AS total_casos
FROM by_area
WHERE area IS NOT NULL
GROUP BY doenca, ano, area, codigo_municipio, nome_municipio
QUALIFY posicao <= 50
