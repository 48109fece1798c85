WITH filled AS (
    SELECT doenca, codigo_municipio, t, coalesce(casos, 0) AS casos
    FROM (
        SELECT doenca, codigo_municipio, unnest(generate_series(min(t), max(t)))::INT AS t
        FROM monthly_cases GROUP BY doenca, codigo_municipio
    ) LEFT JOIN monthly_cases USING (doenca, codigo_municipio, t)
)
SELECT doenca, codigo_municipio, t // 12 AS ano, t % 12 + 1 AS mes, casos,
    sum(casos) OVER (PARTITION BY doenca, codigo_municipio ORDER BY t ROWS 11 PRECEDING)::BIGINT
        AS casos_12_meses,
    sum(casos) OVER (PARTITION BY doenca, codigo_municipio, t // 12 ORDER BY t)::BIGINT
        AS casos_no_ano
FROM filled
