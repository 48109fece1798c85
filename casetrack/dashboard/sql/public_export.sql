SELECT * REPLACE (if(casos_ano BETWEEN 1 AND 4, NULL, casos_ano) AS casos_ano),
    g.casos_ano BETWEEN 1 AND 4 AS suprimido
FROM gold_located g
