WITH rates AS (
    SELECT doenca, codigo_municipio, ano, casos, habitantes, 100000 * casos / habitantes AS taxa
    FROM yearly_cases LEFT JOIN yearly_population USING (codigo_municipio, ano)
)
SELECT *, if(taxa IS NULL, NULL,
        1 + 5 * (rank() OVER (PARTITION BY doenca, ano ORDER BY taxa NULLS LAST) - 1)
            // greatest(count(taxa) OVER (PARTITION BY doenca, ano), 1))::INT AS quintil
FROM rates
