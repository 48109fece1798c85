WITH classified AS (
    SELECT doenca, ano, casos_ano,
        unnest(['faixa_etaria', 'sexo', 'raca', 'evolucao', 'zona']) AS dimensao,
        unnest([faixa, sexo, raca, evolucao, zona]) AS s
    FROM (
        SELECT doenca, ano, casos_ano,
            list_sum([*COLUMNS('^faixa_etaria_')]) AS faixa,
            list_sum([*COLUMNS('^sexo_')]) AS sexo,
            list_sum([*COLUMNS('^raca_')]) AS raca,
            list_sum([*COLUMNS('^evolucao_')]) AS evolucao,
            list_sum([*COLUMNS('^zona_')]) AS zona
        FROM annual_case_rows
    )
)
SELECT doenca, ano, dimensao, sum(casos_ano)::BIGINT AS casos, sum(s)::BIGINT AS informados,
    sum(greatest(casos_ano - s, 0))::BIGINT AS sem_informacao,
    count(*) FILTER (s > casos_ano) AS linhas_excedentes,
    (casos - sem_informacao) / casos AS completude
FROM classified
GROUP BY doenca, ano, dimensao
