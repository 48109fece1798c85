WITH states AS (SELECT *, if(operacao = 'D', NULL, casos_mes) AS state FROM bronze_revisions),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY doenca, codigo_municipio, ano, mes, tipo_municipio
        ORDER BY emitido_em, id_revisao)
)
SELECT id_revisao, doenca, codigo_municipio, ano, mes, tipo_municipio, casos_mes,
    count(state) OVER issued::INT AS versao, emitido_em AS valido_de,
    lead(emitido_em) OVER issued AS valido_ate
FROM changes
WINDOW issued AS (
    PARTITION BY doenca, codigo_municipio, ano, mes, tipo_municipio ORDER BY emitido_em, id_revisao)
QUALIFY state IS NOT NULL
