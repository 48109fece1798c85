WITH filled AS (
    SELECT doenca, codigo_municipio, ano, coalesce(casos, 0) AS casos
    FROM (
        SELECT *, unnest(range(2014, 2026)) AS ano
        FROM (SELECT DISTINCT doenca, codigo_municipio FROM yearly_cases WHERE ano >= 2014)
    ) LEFT JOIN yearly_cases USING (doenca, codigo_municipio, ano)
)
SELECT doenca, codigo_municipio,
    count(*) FILTER (early.ano = late.ano AND late.casos > 0)::INT AS anos_com_casos,
    median((late.casos - early.casos) / nullif(late.ano - early.ano, 0)) AS inclinacao,
    sum(sign(late.casos - early.casos))::INT AS kendall_s
FROM filled early JOIN filled late USING (doenca, codigo_municipio)
WHERE early.ano <= late.ano
GROUP BY ALL
