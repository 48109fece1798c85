WITH repeated AS (
    SELECT codigo_municipio, count(*) AS linhas, count(DISTINCT nome_municipio) AS nomes
    FROM bronze_names
    GROUP BY ALL
    HAVING count(codigo_municipio) > 1
),
resident AS (FROM bronze_annual WHERE tipo_municipio = 'residencia')
SELECT codigo_municipio, linhas, nomes, coalesce(sum(casos_ano), 0)::BIGINT AS casos,
    (linhas - 1) * casos AS casos_excedentes
FROM repeated LEFT JOIN resident USING (codigo_municipio)
GROUP BY codigo_municipio, linhas, nomes
