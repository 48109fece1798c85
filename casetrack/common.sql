-- Expressions that the statements of all queries share.
WITH
annual_source AS (
    SELECT *, 'dengue' AS doenca FROM dengue_anual
    UNION ALL BY NAME SELECT *, 'hepatites' AS doenca FROM hepatites_anual
    UNION ALL BY NAME SELECT *, 'toxo_gestacional' AS doenca FROM toxo_gestacional_anual
    UNION ALL BY NAME SELECT * FROM outras_anual
),
-- Counts are made whole per table, so a column that a table lacks stays null.
annual_counts AS (
    SELECT 'dengue' AS doenca, codigo_municipio, ano, tipo_municipio,
        ifnull(try_cast(trunc(COLUMNS(* EXCLUDE (codigo_municipio, ano, tipo_municipio)))
            AS BIGINT), 0)
    FROM dengue_anual
    UNION ALL BY NAME
    SELECT 'hepatites' AS doenca, codigo_municipio, ano, tipo_municipio,
        ifnull(try_cast(trunc(COLUMNS(* EXCLUDE (codigo_municipio, ano, tipo_municipio)))
            AS BIGINT), 0)
    FROM hepatites_anual
    UNION ALL BY NAME
    SELECT 'toxo_gestacional' AS doenca, codigo_municipio, ano, tipo_municipio,
        ifnull(try_cast(trunc(COLUMNS(* EXCLUDE (codigo_municipio, ano, tipo_municipio)))
            AS BIGINT), 0)
    FROM toxo_gestacional_anual
    UNION ALL BY NAME
    SELECT doenca, codigo_municipio, ano, tipo_municipio,
        ifnull(try_cast(trunc(COLUMNS(* EXCLUDE (doenca, codigo_municipio, ano, tipo_municipio)))
            AS BIGINT), 0)
    FROM outras_anual
),
annual_typed AS (
    SELECT * REPLACE (
        coalesce(regexp_replace(codigo_municipio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            '0') AS codigo_municipio,
        coalesce(tipo_municipio, '0') AS tipo_municipio)
    FROM annual_counts
),
monthly_typed AS (
    SELECT doenca,
        coalesce(regexp_replace(codigo_municipio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            '0') AS codigo_municipio,
        ano, coalesce(mes, '0') AS mes, coalesce(tipo_municipio, '0') AS tipo_municipio,
        coalesce(try_cast(trunc(casos_mes) AS BIGINT), 0) AS casos_mes,
        coalesce(casos_confirmados, 0)::BIGINT AS casos_confirmados
    FROM notif_mensal
),
revisions_typed AS (
    SELECT DISTINCT id_revisao, doenca,
        coalesce(regexp_replace(codigo_municipio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            '0') AS codigo_municipio,
        ano, coalesce(mes, '0') AS mes, coalesce(tipo_municipio, '0') AS tipo_municipio,
        operacao, coalesce(casos_mes, 0) AS casos_mes,
        make_timestamp(epoch_us(emitido_em)) AS emitido_em,
        make_timestamp(epoch_us(recebido_em)) AS recebido_em
    FROM revisao_mensal
),
places AS (
    SELECT * REPLACE (
        regexp_replace(codigo_municipio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS codigo_municipio,
        regexp_replace(nome_municipio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS nome_municipio,
        regexp_replace(codigo_sucessor, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS codigo_sucessor)
    FROM municipio
),

bronze_names AS (
    SELECT codigo_municipio,
        CASE WHEN nome_municipio = '' THEN '' ELSE array_to_string(list_transform(
            regexp_extract_all(nome_municipio, '\pL+|\PL+'),
            lambda run: upper(run[1]) || lower(run[2:])), '') END AS nome_municipio
    FROM places
),
bronze_annual AS (FROM annual_typed WHERE ano BETWEEN '2007' AND '2025'),
bronze_monthly AS (FROM monthly_typed WHERE ano BETWEEN '2007' AND '2025'),
bronze_revisions AS (FROM revisions_typed WHERE ano BETWEEN '2007' AND '2025'),
bronze_facts AS (
    SELECT doenca, 'anual' AS grao, doenca || '_anual' AS tabela,
        codigo_municipio, ano, tipo_municipio, casos_ano AS casos
    FROM bronze_annual
    UNION ALL
    SELECT doenca, 'mensal', doenca || '_mensal', codigo_municipio, ano, tipo_municipio, casos_mes
    FROM bronze_monthly
),
fact_tables AS (
    SELECT doenca, ordem, grao, doenca || '_' || grao AS tabela
    FROM (SELECT *, unnest(['anual', 'mensal']) AS grao FROM doenca_registro)
),

annual_conformed AS (
    SELECT codigo_municipio, ano, tipo_municipio, casos_ano,
        coalesce(faixa_etaria_1_ano, 0) AS faixa_etaria_menor_1,
        coalesce(faixa_etaria_1_4, 0) AS faixa_etaria_1_4,
        coalesce(faixa_etaria_5_9, 0) AS faixa_etaria_5_9,
        coalesce(faixa_etaria_10_14, 0) AS faixa_etaria_10_14,
        coalesce(faixa_etaria_15_19, 0) AS faixa_etaria_15_19,
        coalesce(faixa_etaria_20_39, 0) AS faixa_etaria_20_39,
        coalesce(faixa_etaria_40_59, 0) AS faixa_etaria_40_59,
        coalesce(faixa_etaria_60_64, 0) AS faixa_etaria_60_64,
        coalesce(faixa_etaria_65_69, 0) AS faixa_etaria_65_69,
        coalesce(faixa_etaria_70_79, 0) AS faixa_etaria_70_79,
        coalesce(sexo_masculino, 0) AS sexo_masculino,
        coalesce(sexo_feminino, 0) AS sexo_feminino,
        coalesce(raca_branca, 0) AS raca_branca,
        coalesce(raca_preta, 0) AS raca_preta,
        coalesce(raca_parda, 0) AS raca_parda,
        coalesce(raca_amarela, 0) AS raca_amarela,
        coalesce(raca_indigena, 0) AS raca_indigena,
        coalesce(evolucao_cura, 0) AS evolucao_cura,
        coalesce(evolucao_obito_pelo_agravo_notificado, 0) AS evolucao_obito_agravo,
        coalesce(evolucao_obito_por_outra_causa, 0) AS evolucao_obito_outra,
        coalesce(evolucao_obito_em_investigacao, 0) AS evolucao_obito_investigacao,
        coalesce(zona_urbana, 0) AS zona_urbana,
        coalesce(zona_rural, 0) AS zona_rural,
        doenca
    FROM bronze_annual
),
silver_annual AS (
    SELECT f.codigo_municipio, nome_municipio, f.* EXCLUDE (codigo_municipio)
    FROM annual_conformed f LEFT JOIN bronze_names USING (codigo_municipio)
),
named_monthly AS (FROM bronze_monthly LEFT JOIN bronze_names USING (codigo_municipio)),
silver_monthly AS (
    SELECT codigo_municipio[:10] AS codigo_municipio, nome_municipio, ano[:4] AS ano,
        mes[:2] AS mes, tipo_municipio, casos_mes, doenca
    FROM named_monthly
),
silver_facts AS (FROM bronze_facts LEFT JOIN bronze_names USING (codigo_municipio)),

gold_totals AS (
    SELECT doenca, sum(casos_ano) FILTER (tipo_municipio = 'residencia')::BIGINT AS total_casos
    FROM doenca_registro LEFT JOIN silver_annual USING (doenca)
    GROUP BY doenca
),
gold_yearly AS (
    SELECT s.codigo_municipio[:10] AS codigo_municipio, nome_municipio, s.ano[:4] AS ano, doenca,
        sum(casos_ano)::BIGINT AS casos_ano
    FROM silver_annual s
    WHERE tipo_municipio = 'residencia'
    GROUP BY s.codigo_municipio, nome_municipio, s.ano, doenca
),
gold_monthly AS (
    SELECT codigo_municipio, nome_municipio, ano, mes, doenca, sum(casos_mes)::BIGINT AS casos_mes
    FROM silver_monthly
    WHERE tipo_municipio = 'residencia'
    GROUP BY ALL
),
gold_overall AS (
    SELECT s.codigo_municipio[:10] AS codigo_municipio, nome_municipio, doenca,
        sum(casos_ano)::BIGINT AS total_casos
    FROM silver_annual s
    WHERE tipo_municipio = 'residencia'
    GROUP BY s.codigo_municipio, nome_municipio, doenca
),
gold_located AS (
    SELECT codigo_municipio, nome_municipio, uf, regiao, ano, doenca, casos_ano
    FROM gold_yearly LEFT JOIN estado ON codigo_uf = codigo_municipio[:2]
),

-- Rows with a well-formed date, and the resident cases among them.
dated_annual AS (
    SELECT * REPLACE (try_cast(ano AS INT) AS ano) FROM annual_conformed f
    WHERE regexp_full_match(f.ano, '[0-9]{4}')
),
dated_monthly AS (
    SELECT * REPLACE (try_cast(ano AS INT) AS ano, try_cast(mes AS INT) AS mes)
    FROM bronze_monthly f
    WHERE regexp_full_match(f.ano, '[0-9]{4}') AND regexp_full_match(f.mes, '0?[1-9]|1[0-2]')
),
dated_revisions AS (
    SELECT * REPLACE (try_cast(ano AS INT) AS ano, try_cast(mes AS INT) AS mes)
    FROM bronze_revisions f
    WHERE regexp_full_match(f.ano, '[0-9]{4}') AND regexp_full_match(f.mes, '0?[1-9]|1[0-2]')
        AND tipo_municipio = 'residencia'
),
annual_case_rows AS (FROM dated_annual WHERE tipo_municipio = 'residencia' AND casos_ano >= 1),
yearly_cases AS (
    SELECT doenca, codigo_municipio, ano, sum(casos_ano)::BIGINT AS casos
    FROM annual_case_rows
    GROUP BY ALL
),
monthly_cases AS (
    SELECT doenca, codigo_municipio, ano, mes, 12 * ano + mes - 1 AS t,
        sum(casos_mes)::BIGINT AS casos
    FROM dated_monthly
    WHERE tipo_municipio = 'residencia' AND casos_mes >= 1
    GROUP BY ALL
),
last_revisions AS (
    FROM bronze_revisions
    QUALIFY row_number() OVER (PARTITION BY doenca, codigo_municipio, ano, mes, tipo_municipio
        ORDER BY emitido_em DESC, id_revisao DESC) = 1
),
yearly_population AS (
    SELECT codigo_municipio, y::INT AS ano, arg_max(habitantes, p.ano) AS habitantes
    FROM populacao p JOIN range(2007, 2026) years(y) ON p.ano <= y
    WHERE habitantes > 0
    GROUP BY codigo_municipio, y
),
neighbours AS (
    SELECT codigo_a AS a, codigo_b AS b FROM divisa WHERE codigo_a <> codigo_b
    UNION
    SELECT codigo_b, codigo_a FROM divisa WHERE codigo_a <> codigo_b
)
