SELECT * FROM gold_located WHERE doenca = 'dengue' AND ano = '2024' AND regiao = 'Sudeste'
