WITH cells AS (
    SELECT 'dengue_anual' AS tabela, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dengue_anual)
        UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
    UNION ALL SELECT 'hepatites_anual', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hepatites_anual)
        UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
    UNION ALL SELECT 'toxo_gestacional_anual', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM toxo_gestacional_anual)
        UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
    UNION ALL SELECT 'outras_anual', * FROM (SELECT COLUMNS(*)::VARCHAR FROM outras_anual)
        UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
    UNION ALL SELECT 'notif_mensal', * FROM (SELECT COLUMNS(*)::VARCHAR FROM notif_mensal)
        UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
),
listed AS (
    SELECT 'dengue_anual' AS tabela, * FROM (DESCRIBE dengue_anual)
    UNION ALL SELECT 'hepatites_anual', * FROM (DESCRIBE hepatites_anual)
    UNION ALL SELECT 'toxo_gestacional_anual', * FROM (DESCRIBE toxo_gestacional_anual)
    UNION ALL SELECT 'outras_anual', * FROM (DESCRIBE outras_anual)
    UNION ALL SELECT 'notif_mensal', * FROM (DESCRIBE notif_mensal)
),
typed AS (
    SELECT listed.tabela, column_name AS coluna, cells.coluna AS cell,
        column_type = 'VARCHAR' AS textual,
        if(textual, valor, NULL) AS texto,
        if(textual OR valor LIKE '%nan', NULL, try_cast(valor AS DOUBLE)) AS numero
    FROM listed LEFT JOIN cells ON cells.tabela = listed.tabela AND cells.coluna = column_name
)
SELECT tabela, coluna, count(cell) AS linhas, linhas - count(texto) - count(numero) AS nulos,
    count(DISTINCT texto) + count(DISTINCT numero) AS distintos,
    if(textual, NULL, count(*) FILTER (numero < 0)) AS negativos,
    if(textual, NULL, count(*) FILTER (numero <> trunc(numero))) AS fracionarios,
    min(numero) AS minimo, max(numero) AS maximo
FROM typed
GROUP BY tabela, coluna, textual
