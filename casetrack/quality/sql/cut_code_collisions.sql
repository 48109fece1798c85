SELECT codigo_municipio[:10] AS codigo_cortado, count(DISTINCT codigo_municipio) AS codigos,
    sum(if(grao = 'anual', casos, 0))::BIGINT AS casos_anual,
    sum(if(grao = 'mensal', casos, 0))::BIGINT AS casos_mensal
FROM bronze_facts
WHERE tipo_municipio = 'residencia'
GROUP BY ALL
HAVING max(length(codigo_municipio)) > 10
