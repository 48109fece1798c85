SELECT camada, tabela, 'OK' AS status, linhas, casos::BIGINT AS casos
FROM (
    SELECT 'bronze' AS camada, tabela, count(ano) AS linhas, sum(casos) AS casos
    FROM fact_tables LEFT JOIN bronze_facts USING (tabela) GROUP BY tabela
    UNION ALL SELECT 'bronze', 'municipio', count(*), NULL FROM municipio
    UNION ALL SELECT 'silver', tabela, count(ano), sum(casos)
    FROM fact_tables LEFT JOIN silver_facts USING (tabela) GROUP BY tabela
    UNION ALL SELECT 'gold', 'kpi_total_por_doenca', count(*), sum(total_casos) FROM gold_totals
    UNION ALL SELECT 'gold', 'casos_por_municipio_ano', count(*), sum(casos_ano) FROM gold_yearly
    UNION ALL SELECT 'gold', 'casos_mensais', count(*), sum(casos_mes) FROM gold_monthly
    UNION ALL SELECT 'gold', 'casos_por_municipio', count(*), sum(total_casos) FROM gold_overall
)
