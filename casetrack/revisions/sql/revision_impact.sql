WITH stored AS (
    SELECT doenca, codigo_municipio, ano, mes, tipo_municipio, sum(casos_mes) AS antes
    FROM bronze_monthly
    GROUP BY ALL
),
cells AS (
    SELECT doenca, codigo_municipio, ano, antes,
        CASE WHEN operacao IS NULL THEN antes WHEN operacao <> 'D' THEN casos_mes END AS depois
    FROM stored FULL JOIN last_revisions USING (doenca, codigo_municipio, ano, mes, tipo_municipio)
    WHERE tipo_municipio = 'residencia'
)
SELECT doenca, codigo_municipio, ano,
    count(depois) FILTER (antes IS NULL) AS inseridas,
    count(*) FILTER (antes <> depois) AS alteradas,
    count(antes) FILTER (depois IS NULL) AS removidas,
    coalesce(sum(antes), 0)::BIGINT AS casos_antes,
    coalesce(sum(depois), 0)::BIGINT AS casos_depois
FROM cells
GROUP BY ALL
HAVING bool_or(antes IS DISTINCT FROM depois)
