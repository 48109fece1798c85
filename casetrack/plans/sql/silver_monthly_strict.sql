SELECT codigo_municipio, nome_municipio, ano, mes, tipo_municipio, casos_mes, doenca
FROM named_monthly
