SELECT codigo_municipio, ano, mes, earlier.casos AS casos_fonte_antiga,
    later.casos AS casos_fonte_nova, least(earlier.casos, later.casos) AS casos_duplicaveis
FROM monthly_cases earlier JOIN monthly_cases later USING (codigo_municipio, ano, mes)
WHERE earlier.doenca = 'dengue_antigo' AND later.doenca = 'dengue'
