WITH RECURSIVE successors AS (
    SELECT codigo_municipio AS retired, min(codigo_sucessor) AS successor
    FROM places WHERE codigo_sucessor <> '' GROUP BY ALL
),
walks AS (
    SELECT retired AS codigo_municipio, [retired] AS passed, successor AS reached FROM successors
    UNION ALL
    SELECT codigo_municipio, list_append(passed, reached), successor
    FROM walks JOIN successors ON retired = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (
    SELECT codigo_municipio,
        coalesce(list_min(passed[list_position(passed, reached):]), reached) AS final
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY codigo_municipio ORDER BY len(passed) DESC) = 1
)
SELECT doenca, coalesce(final, codigo_municipio) AS codigo_atual, sum(casos)::BIGINT AS total_casos,
    count(DISTINCT codigo_municipio) AS codigos
FROM yearly_cases LEFT JOIN ends USING (codigo_municipio)
GROUP BY ALL
