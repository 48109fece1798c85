WITH RECURSIVE filled AS (
    SELECT doenca, codigo_municipio, t, coalesce(casos, 0) AS casos
    FROM (
        SELECT *, unnest(range(12 * 2007, 12 * 2026))::INT AS t
        FROM (SELECT DISTINCT doenca, codigo_municipio FROM monthly_cases)
    ) LEFT JOIN monthly_cases USING (doenca, codigo_municipio, t)
),
series AS (
    SELECT doenca, codigo_municipio, list(casos ORDER BY t) AS casos,
        list(esperado ORDER BY t) AS esperado
    FROM (
        SELECT *, quantile_disc(casos, 0.5) OVER (PARTITION BY doenca, codigo_municipio, t % 12
            ORDER BY t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS esperado
        FROM filled
    )
    WHERE t >= 12 * 2012
    GROUP BY ALL
),
walk AS (
    SELECT doenca, codigo_municipio, 0 AS i, 0::BIGINT AS soma, false AS alarm FROM series
    UNION ALL
    SELECT doenca, codigo_municipio, i + 1,
        greatest(0, if(alarm, 0, soma) + casos[i + 1] - esperado[i + 1] - 1) AS total,
        total >= 10 + 2 * esperado[i + 1]
    FROM walk JOIN series USING (doenca, codigo_municipio)
    WHERE i < 168
)
SELECT doenca, codigo_municipio, 2012 + (i - 1) // 12 AS ano, (i - 1) % 12 + 1 AS mes,
    casos[i] AS casos, esperado[i] AS esperado, soma
FROM walk JOIN series USING (doenca, codigo_municipio)
WHERE alarm
