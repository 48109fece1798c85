WITH present AS (
    SELECT 'dengue' AS doenca, list(column_name) AS colunas FROM (DESCRIBE dengue_anual)
    UNION ALL SELECT 'hepatites', list(column_name) FROM (DESCRIBE hepatites_anual)
    UNION ALL SELECT 'toxo_gestacional', list(column_name) FROM (DESCRIBE toxo_gestacional_anual)
),
-- The stacked annual table has just the standard columns.
lacking AS (
    SELECT doenca, string_agg(column_name, ',' ORDER BY column_name) AS ausentes
    FROM present JOIN (DESCRIBE outras_anual) ON NOT list_contains(colunas, column_name)
    WHERE column_name <> 'doenca'
    GROUP BY doenca
)
SELECT doenca, if(ausentes IS NULL, 'OK', 'ERRO') AS status,
    coalesce(ausentes, '') AS colunas_ausentes,
    if(ausentes IS NULL, count(ano), NULL) AS linhas,
    if(ausentes IS NULL, coalesce(sum(casos_ano) FILTER (tipo_municipio = 'residencia'), 0), NULL)
        ::BIGINT AS casos_residencia
FROM doenca_registro LEFT JOIN lacking USING (doenca) LEFT JOIN silver_annual USING (doenca)
GROUP BY doenca, ausentes
