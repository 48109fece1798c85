WITH RECURSIVE reached AS (
    SELECT doenca, codigo_municipio, 0 AS anel, codigo_municipio AS foco
    FROM yearly_cases WHERE ano = 2024 AND casos >= 100
    UNION
    SELECT doenca, b, anel + 1, foco FROM reached JOIN neighbours ON a = codigo_municipio
    WHERE anel < 5
)
FROM reached
QUALIFY row_number() OVER (PARTITION BY doenca, codigo_municipio ORDER BY anel, foco) = 1
