WITH states AS (
    SELECT doenca, uf, ano, sum(casos_ano)::BIGINT AS casos,
        sum(evolucao_obito_agravo)::BIGINT AS obitos,
        sum(evolucao_obito_investigacao)::BIGINT AS em_investigacao, obitos / casos AS letalidade
    FROM annual_case_rows LEFT JOIN estado ON codigo_uf = codigo_municipio[:2]
    WHERE doenca <> 'hepatites'
    GROUP BY doenca, uf, ano
),
country AS (SELECT doenca, ano, sum(obitos) / sum(casos) AS nacional FROM states GROUP BY ALL)
SELECT states.*, if(nacional > 0, letalidade / nacional, NULL) AS razao_nacional
FROM states JOIN country USING (doenca, ano)
