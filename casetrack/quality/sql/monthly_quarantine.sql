SELECT doenca, codigo_municipio, ano, mes, tipo_municipio,
    if(isnan(f.casos_mes), NULL, f.casos_mes) AS casos_mes,
    CASE
        WHEN regexp_full_match(ano, '[0-9]{4}') IS NOT TRUE THEN 'ano'
        WHEN regexp_full_match(mes, '0?[1-9]|1[0-2]') IS NOT TRUE THEN 'mes'
        WHEN (tipo_municipio IN ('residencia', 'notificacao', 'infeccao')) IS NOT TRUE THEN 'tipo'
        WHEN (f.casos_mes = try_cast(f.casos_mes AS UBIGINT)) IS NOT TRUE THEN 'casos'
        WHEN (regexp_replace(codigo_municipio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            IN (SELECT codigo_municipio FROM places)) IS NOT TRUE THEN 'codigo'
    END AS motivo
FROM notif_mensal f
WHERE motivo IS NOT NULL
