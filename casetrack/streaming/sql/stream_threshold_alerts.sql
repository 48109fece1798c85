SELECT doenca, codigo_municipio, ano, mes, id_revisao, casos_mes, habitantes, recebido_em
FROM dated_revisions JOIN yearly_population USING (codigo_municipio, ano)
WHERE operacao <> 'D' AND casos_mes >= 5 AND 100000 * casos_mes >= 30 * habitantes
QUALIFY row_number() OVER (
    PARTITION BY doenca, codigo_municipio, ano, mes ORDER BY recebido_em, id_revisao) = 1
