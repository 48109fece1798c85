WITH aged AS (
    UNPIVOT (
        SELECT doenca, uf, ano, COLUMNS('^faixa_etaria_')
        FROM annual_case_rows JOIN estado ON codigo_uf = codigo_municipio[:2]
    ) ON COLUMNS('^faixa_etaria_') INTO NAME counter VALUE n
),
sick AS (
    SELECT doenca, uf, ano, replace(counter, 'menor_1', '1_ano') AS faixa,
        sum(greatest(n, 0)) AS n
    FROM aged GROUP BY ALL
),
latest AS (
    SELECT codigo_municipio, faixa, y::INT AS ano, arg_max(habitantes, p.ano) AS people
    FROM populacao_faixa p JOIN range(2007, 2026) years(y) ON p.ano <= y
    WHERE habitantes > 0
    GROUP BY codigo_municipio, faixa, y
),
living AS (
    SELECT uf, ano, faixa, sum(people) AS people
    FROM latest JOIN estado ON codigo_uf = codigo_municipio[:2] GROUP BY ALL
),
bands AS (
    SELECT *, sum(people) OVER (PARTITION BY doenca, ano, faixa) AS weight
    FROM (SELECT DISTINCT doenca, ano, faixa, estado.uf FROM sick, estado)
        LEFT JOIN sick USING (doenca, uf, ano, faixa) LEFT JOIN living USING (uf, ano, faixa)
)
SELECT doenca, uf, ano, coalesce(sum(n), 0)::BIGINT AS casos,
    coalesce(sum(people), 0)::BIGINT AS habitantes,
    100000 * coalesce(sum(n), 0) / sum(people) AS taxa_bruta,
    if(count(people) = 10, sum(100000 * coalesce(n, 0) / people * weight) / sum(weight), NULL)
        AS taxa_padronizada
FROM bands GROUP BY ALL
