SELECT regiao, uf FROM estado
UNION ALL SELECT 'TODOS', uf FROM estado
