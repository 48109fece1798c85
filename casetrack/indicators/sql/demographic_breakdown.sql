WITH counters AS (
    FROM annual_case_rows
    UNPIVOT (n FOR contador IN (COLUMNS('^(faixa_etaria|sexo|raca|evolucao|zona)_')))
),
sums AS (
    SELECT doenca, uf, ano,
        regexp_extract(contador, '^(faixa_etaria|sexo|raca|evolucao|zona)') AS dimensao,
        contador, sum(n)::BIGINT AS casos
    FROM counters LEFT JOIN estado ON codigo_uf = codigo_municipio[:2]
    GROUP BY ALL
)
SELECT *, if(sum(casos) OVER whole > 0, casos / sum(casos) OVER whole, NULL) AS proporcao
FROM sums
WINDOW whole AS (PARTITION BY doenca, uf, ano, dimensao)
