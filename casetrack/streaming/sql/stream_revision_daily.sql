SELECT emitido_em::DATE AS dia, uf, count(*) AS revisoes,
    count(*) FILTER (operacao = 'D') AS exclusoes,
    count(*) FILTER (recebido_em > emitido_em + INTERVAL 168 HOUR) AS atrasadas
FROM revisions_typed LEFT JOIN estado ON codigo_uf = codigo_municipio[:2]
GROUP BY ALL
