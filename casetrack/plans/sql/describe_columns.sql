WITH source_columns AS (
    SELECT 'dengue_anual' AS fonte, column_name FROM (DESCRIBE dengue_anual)
    UNION ALL SELECT 'hepatites_anual', column_name FROM (DESCRIBE hepatites_anual)
    UNION ALL SELECT 'toxo_gestacional_anual', column_name FROM (DESCRIBE toxo_gestacional_anual)
    UNION ALL SELECT 'anual', column_name FROM (DESCRIBE outras_anual)
    UNION ALL SELECT 'mensal', column_name FROM (DESCRIBE notif_mensal)
),
stored_columns AS (
    SELECT tabela, lower(column_name) AS coluna
    FROM fact_tables JOIN source_columns ON fonte = CASE
        WHEN tabela IN ('dengue_anual', 'hepatites_anual', 'toxo_gestacional_anual') THEN tabela
        ELSE grao END
    WHERE column_name <> 'doenca'
    UNION ALL SELECT 'municipio', unnest(['codigo_municipio', 'nome_municipio'])
)
SELECT tabela, coluna,
    CASE WHEN coluna IN ('codigo_municipio', 'nome_municipio', 'ano', 'mes', 'tipo_municipio')
        THEN 'string' ELSE 'bigint' END AS tipo,
    -- The stacked annual table has just the standard columns.
    coluna IN ('nome_municipio', 'mes', 'casos_mes')
        OR coluna IN (SELECT column_name FROM source_columns WHERE fonte = 'anual')
        AS chega_ao_silver
FROM stored_columns
