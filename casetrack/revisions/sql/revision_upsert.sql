SELECT doenca, codigo_municipio, ano, mes, tipo_municipio, casos_mes, id_revisao
FROM last_revisions
WHERE operacao <> 'D'
UNION ALL
SELECT doenca, codigo_municipio, ano, mes, tipo_municipio, sum(casos_mes)::BIGINT, NULL
FROM bronze_monthly
    ANTI JOIN last_revisions USING (doenca, codigo_municipio, ano, mes, tipo_municipio)
GROUP BY ALL
