SELECT doenca, codigo_municipio, ano, mes, tipo_municipio, casos_mes, id_revisao, emitido_em
FROM last_revisions
WHERE operacao <> 'D'
