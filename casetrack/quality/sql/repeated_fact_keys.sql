WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY doenca, codigo_municipio, ano, mes, tipo_municipio,
        casos_mes, casos_confirmados) AS copia
    FROM bronze_monthly
)
SELECT doenca, codigo_municipio, ano, mes, tipo_municipio,
    count(*) AS linhas, sum(casos_mes)::BIGINT AS casos,
    count(*) FILTER (copia = 1) AS linhas_distintas,
    sum(casos_mes) FILTER (copia = 1)::BIGINT AS casos_distintos
FROM numbered
GROUP BY ALL
HAVING count(*) > 1
