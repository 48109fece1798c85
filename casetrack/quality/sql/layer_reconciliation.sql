WITH source AS (
    SELECT doenca, grao, count(*) AS linhas, sum(casos) AS casos,
        sum(casos) FILTER ((ano BETWEEN '2007' AND '2025') IS NOT TRUE) AS fora
    FROM (
        SELECT doenca, 'anual' AS grao, ano, casos_ano AS casos FROM annual_typed
        UNION ALL SELECT doenca, 'mensal', ano, casos_mes FROM monthly_typed
    )
    GROUP BY ALL
),
bronze AS (
    SELECT doenca, grao, count(*) AS linhas, sum(casos) AS casos FROM bronze_facts GROUP BY ALL
),
silver AS (
    SELECT doenca, grao, count(*) AS linhas, sum(casos) AS casos,
        sum(casos) FILTER (tipo_municipio <> 'residencia') AS outros,
        sum(casos) FILTER (tipo_municipio = 'residencia') AS gold
    FROM silver_facts
    GROUP BY ALL
)
SELECT doenca, grao,
    coalesce(source.linhas, 0) AS linhas_fonte,
    coalesce(bronze.linhas, 0) AS linhas_bronze,
    coalesce(silver.linhas, 0) AS linhas_silver,
    coalesce(source.casos, 0)::BIGINT AS casos_fonte,
    coalesce(fora, 0)::BIGINT AS casos_fora,
    coalesce(silver.casos - bronze.casos, 0)::BIGINT AS casos_repetidos,
    coalesce(outros, 0)::BIGINT AS casos_outros,
    coalesce(gold, 0)::BIGINT AS casos_gold
FROM fact_tables
    LEFT JOIN source USING (doenca, grao)
    LEFT JOIN bronze USING (doenca, grao)
    LEFT JOIN silver USING (doenca, grao)
