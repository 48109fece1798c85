WITH known AS (
    SELECT corte::DATE AS corte, doenca, ano, operacao, casos_mes
    FROM bronze_revisions
        JOIN generate_series(DATE '2023-02-01', DATE '2026-04-01', INTERVAL 1 MONTH) cutoffs(corte)
        ON recebido_em < corte
    WHERE tipo_municipio = 'residencia'
    QUALIFY row_number() OVER (PARTITION BY corte, doenca, codigo_municipio, ano, mes
        ORDER BY emitido_em DESC, id_revisao DESC) = 1
)
SELECT corte, doenca, ano, count(*) AS chaves, sum(casos_mes)::BIGINT AS casos
FROM known
WHERE operacao <> 'D'
GROUP BY ALL
