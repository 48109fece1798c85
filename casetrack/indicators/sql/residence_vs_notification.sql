SELECT doenca, codigo_municipio, ano,
    sum(if(tipo_municipio = 'residencia', casos_ano, 0))::BIGINT AS casos_residencia,
    sum(if(tipo_municipio = 'notificacao', casos_ano, 0))::BIGINT AS casos_notificacao,
    casos_notificacao - casos_residencia AS saldo,
    casos_notificacao / nullif(casos_residencia, 0) AS razao
FROM dated_annual
WHERE tipo_municipio IN ('residencia', 'notificacao') AND casos_ano >= 1
GROUP BY doenca, codigo_municipio, ano
