WITH cells AS (
    SELECT doenca, codigo_municipio, ano, min(recebido_em)::DATE - make_date(ano, mes, 1) AS dias
    FROM dated_revisions
    WHERE operacao <> 'D'
    GROUP BY doenca, codigo_municipio, ano, mes
)
SELECT doenca, uf, ano, count(*) AS celulas,
    list(dias ORDER BY dias)[(count(*) + 1) // 2]::INT AS dias_p50,
    list(dias ORDER BY dias)[(9 * count(*) + 9) // 10]::INT AS dias_p90,
    count(*) FILTER (dias <= 60) AS ate_60_dias
FROM cells LEFT JOIN estado ON codigo_uf = codigo_municipio[:2]
GROUP BY doenca, uf, ano
