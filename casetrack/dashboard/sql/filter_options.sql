SELECT 'doenca' AS filtro, doenca AS valor FROM gold_located
UNION SELECT 'ano', ano FROM gold_located
UNION SELECT 'regiao', regiao FROM gold_located WHERE regiao IS NOT NULL
UNION SELECT 'uf', uf FROM gold_located WHERE uf IS NOT NULL
