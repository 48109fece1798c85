WITH rates AS (
    SELECT doenca, ano, codigo_municipio, coalesce(casos, 0) / habitantes AS rate,
        rate - avg(rate) OVER (PARTITION BY doenca, ano) AS z
    FROM yearly_population JOIN (SELECT DISTINCT doenca, ano FROM yearly_cases) USING (ano)
        LEFT JOIN yearly_cases USING (doenca, ano, codigo_municipio)
),
over_areas AS (
    SELECT doenca, ano, count(*) AS municipios,
        if(min(rate) < max(rate), avg(z * z), NULL) AS spread
    FROM rates GROUP BY ALL HAVING max(rate) > 0
),
over_pairs AS (
    SELECT x.doenca, x.ano, count(*) AS pairs, avg(x.z * y.z) AS product
    FROM neighbours JOIN rates x ON x.codigo_municipio = a
        JOIN rates y ON y.codigo_municipio = b AND y.doenca = x.doenca AND y.ano = x.ano
    WHERE a < b
    GROUP BY ALL
)
SELECT doenca, ano, municipios, coalesce(pairs, 0) AS pares,
    if(abs(product / spread) < 1e-9, 0, product / spread) AS moran_i
FROM over_areas LEFT JOIN over_pairs USING (doenca, ano)
