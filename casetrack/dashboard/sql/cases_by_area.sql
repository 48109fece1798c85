SELECT nivel, area, sum(casos_ano)::BIGINT AS total_casos
FROM (
    SELECT unnest(['municipio', 'uf', 'regiao']) AS nivel,
        unnest([codigo_municipio, uf, regiao]) AS area, casos_ano
    FROM gold_located
    WHERE doenca = 'malaria'
)
GROUP BY ALL
