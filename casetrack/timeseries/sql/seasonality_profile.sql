WITH sums AS (
    SELECT doenca, uf, m::INT AS mes, sum(if(c.mes = m, casos, 0))::BIGINT AS casos
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM monthly_cases) c
        LEFT JOIN estado ON codigo_uf = codigo_municipio[:2]
    GROUP BY doenca, uf, m
)
SELECT *, 12 * casos / sum(casos) OVER (PARTITION BY doenca, uf) AS indice,
    row_number() OVER (PARTITION BY doenca, uf ORDER BY casos DESC, mes) = 1 AS pico
FROM sums
