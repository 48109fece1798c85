WITH wide AS (
    PIVOT yearly_cases
    ON doenca IN ('botulismo', 'chagas', 'colera', 'dengue_antigo', 'dengue', 'esquistossomose',
        'febre_tifoide', 'hepatites', 'malaria', 'toxo_congenita', 'toxo_gestacional')
    USING max(casos)
    GROUP BY codigo_municipio, ano
),
extras AS (
    SELECT codigo_municipio, ano,
        sum(if(doenca IN ('dengue_antigo', 'dengue'), casos, 0))::BIGINT AS dengue_total,
        count(*)::INT AS presentes
    FROM yearly_cases
    GROUP BY ALL
)
SELECT codigo_municipio, ano, ifnull(COLUMNS(* EXCLUDE (codigo_municipio, ano)), 0)
FROM (FROM wide JOIN extras USING (codigo_municipio, ano))
