WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY doenca, ano ORDER BY casos DESC) AS posicao
    FROM yearly_cases
)
SELECT this.*, coalesce(prior.casos, 0) AS casos_anterior, prior.posicao AS posicao_anterior,
    (this.casos - prior.casos) / prior.casos AS variacao
FROM ranked this LEFT JOIN ranked prior
    ON prior.doenca = this.doenca AND prior.codigo_municipio = this.codigo_municipio
    AND prior.ano = this.ano - 1
