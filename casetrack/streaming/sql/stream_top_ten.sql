SELECT doenca, ano,
    row_number() OVER (PARTITION BY doenca, ano ORDER BY sum(casos) DESC, codigo_municipio)::INT
        AS posicao,
    codigo_municipio, sum(casos)::BIGINT AS total_casos
FROM monthly_cases
GROUP BY doenca, ano, codigo_municipio
QUALIFY posicao <= 10
