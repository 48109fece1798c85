SELECT codigo_municipio, uf,
    count(*) FILTER (grao = 'anual') AS linhas_anual,
    count(*) FILTER (grao = 'mensal') AS linhas_mensal,
    sum(if(grao = 'anual' AND tipo_municipio = 'residencia', casos, 0))::BIGINT AS casos_residencia,
    min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM bronze_facts
    ANTI JOIN places USING (codigo_municipio)
    LEFT JOIN estado ON codigo_uf = codigo_municipio[:2]
GROUP BY ALL
