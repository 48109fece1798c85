WITH reports AS (SELECT DISTINCT codigo_municipio, 12 * ano + mes - 1 AS t FROM dated_monthly),
months AS (
    SELECT codigo_municipio, unnest(range(min(t), 12 * 2026)) AS t
    FROM reports GROUP BY codigo_municipio
),
silent AS (
    SELECT *, t - row_number() OVER (PARTITION BY codigo_municipio ORDER BY t) AS spell
    FROM months ANTI JOIN reports USING (codigo_municipio, t)
)
SELECT codigo_municipio, make_date(min(t) // 12, min(t) % 12 + 1, 1) AS inicio,
    make_date(max(t) // 12, max(t) % 12 + 1, 1) AS fim, count(*)::INT AS meses,
    fim = DATE '2025-12-01' AS em_aberto
FROM silent
GROUP BY codigo_municipio, spell
HAVING meses >= 6
