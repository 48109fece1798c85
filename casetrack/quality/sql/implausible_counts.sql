SELECT doenca, codigo_municipio, ano, mes, casos,
    quantile_disc(casos, 0.5) OVER (PARTITION BY doenca, codigo_municipio) AS mediana,
    coalesce(max(casos) OVER (PARTITION BY doenca, codigo_municipio ORDER BY t
        RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING EXCLUDE CURRENT ROW), 0) AS adjacente
FROM monthly_cases
QUALIFY casos >= 50 AND casos > 10 * mediana AND casos > 10 * adjacente
