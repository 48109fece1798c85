SELECT count(*) AS n_doencas, count(*) FILTER (casos > 0) AS n_com_casos
FROM doenca_registro LEFT JOIN (
    SELECT doenca, sum(casos_ano) AS casos
    FROM bronze_annual WHERE tipo_municipio = 'residencia' GROUP BY ALL
) USING (doenca)
