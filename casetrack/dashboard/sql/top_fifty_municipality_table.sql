SELECT row_number() OVER (
        ORDER BY sum(casos_ano) DESC, codigo_municipio, nome_municipio NULLS LAST)::INT AS posicao,
    codigo_municipio, nome_municipio, uf, regiao, sum(casos_ano)::BIGINT AS total_casos
FROM gold_located
WHERE doenca = 'dengue'
GROUP BY codigo_municipio, nome_municipio, uf, regiao
QUALIFY posicao <= 50
