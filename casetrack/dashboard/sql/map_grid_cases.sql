WITH seats AS (
    FROM places
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        -- Parquet statistics leave NaN out, and DuckDB skips number tests that they seem to settle.
        AND concat(latitude, longitude) NOT LIKE '%nan%'
    QUALIFY row_number() OVER (PARTITION BY codigo_municipio ORDER BY latitude, longitude) = 1
)
SELECT doenca, floor(latitude * 2) / 2 AS lat_sul, floor(longitude * 2) / 2 AS lon_oeste,
    sum(casos)::BIGINT AS casos, count(DISTINCT codigo_municipio) AS municipios
FROM yearly_cases LEFT JOIN seats USING (codigo_municipio)
GROUP BY ALL
