WITH RECURSIVE seeds AS (
    SELECT codigo_municipio, sum(casos)::BIGINT AS casos
    FROM (
        SELECT codigo_municipio, casos FROM yearly_cases WHERE doenca = 'dengue' AND ano = 2024
        UNION ALL SELECT unnest([codigo_a, codigo_b]), 0 FROM divisa
    )
    GROUP BY ALL
),
routes AS (
    SELECT codigo_municipio AS sender, coalesce(b, codigo_municipio) AS receiver,
        count(*) OVER (PARTITION BY codigo_municipio) AS shares
    FROM seeds LEFT JOIN neighbours ON a = codigo_municipio
),
steps AS (
    SELECT 0 AS step, codigo_municipio, casos, casos::DOUBLE AS risco FROM seeds
    UNION ALL
    SELECT step + 1, receiver, seeds.casos, (seeds.casos + sum(risco / shares)) / 2
    FROM steps JOIN routes ON sender = steps.codigo_municipio
        JOIN seeds ON seeds.codigo_municipio = receiver
    WHERE step < 10
    GROUP BY step, receiver, seeds.casos
)
SELECT codigo_municipio, casos, risco FROM steps WHERE step = 10
