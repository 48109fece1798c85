WITH aged AS (
    SELECT *, unnest(range(7))::INT AS d FROM dated_revisions
    WHERE ano >= 2023 AND recebido_em < TIMESTAMP '2026-01-01'
),
known AS (
    SELECT doenca, ano, mes, d, if(operacao = 'D', 0, casos_mes) AS casos
    FROM aged
    WHERE 12 * year(recebido_em) + month(recebido_em) <= 12 * ano + mes + d
    QUALIFY row_number() OVER (PARTITION BY doenca, codigo_municipio, ano, mes, d
        ORDER BY emitido_em DESC, id_revisao DESC) = 1
),
by_age AS (
    SELECT doenca, d,
        coalesce(sum(casos) FILTER (ano = 2025 AND mes = 12 - d), 0)::BIGINT AS conhecidos,
        coalesce(sum(casos) FILTER (ano < 2025 OR mes <= 6), 0) AS settled
    FROM (SELECT DISTINCT doenca, d FROM aged) LEFT JOIN known USING (doenca, d)
    GROUP BY ALL
)
SELECT doenca, 12 - young.d AS mes, young.conhecidos,
    if(young.settled > 0, final.settled / young.settled, NULL) AS fator,
    young.conhecidos * fator AS estimados
FROM by_age young JOIN by_age final USING (doenca)
WHERE young.d < 6 AND final.d = 6
