WITH annual AS (
    SELECT doenca, codigo_municipio, ano, sum(casos_ano)::BIGINT AS casos_anual
    FROM bronze_annual WHERE tipo_municipio = 'residencia' GROUP BY ALL
),
monthly AS (
    SELECT doenca, codigo_municipio, ano, sum(casos_mes)::BIGINT AS casos_mensal
    FROM bronze_monthly WHERE tipo_municipio = 'residencia' GROUP BY ALL
)
SELECT *, coalesce(casos_anual, 0) - coalesce(casos_mensal, 0) AS diferenca,
    CASE WHEN casos_mensal IS NULL THEN 'so_anual' WHEN casos_anual IS NULL THEN 'so_mensal'
        ELSE 'diverge' END AS situacao
FROM annual FULL JOIN monthly USING (doenca, codigo_municipio, ano)
WHERE casos_anual IS DISTINCT FROM casos_mensal
