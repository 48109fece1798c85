SELECT doenca, rotulo, total_casos,
    row_number() OVER (ORDER BY total_casos DESC NULLS LAST, ordem)::INT AS posicao,
    count(*) OVER () AS n_monitoradas
FROM doenca_registro JOIN gold_totals USING (doenca)
