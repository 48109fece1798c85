SELECT row_number() OVER (
        ORDER BY sum(casos_ano) DESC, codigo_municipio, nome_municipio NULLS LAST)::INT AS posicao,
    codigo_municipio, nome_municipio, sum(casos_ano)::BIGINT AS total_casos
FROM gold_located
WHERE doenca = 'dengue' AND ano = '2024' AND regiao = 'Sudeste' AND uf = 'SP'
GROUP BY codigo_municipio, nome_municipio
QUALIFY posicao <= 10
