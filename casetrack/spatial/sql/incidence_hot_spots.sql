WITH rates AS (
    SELECT doenca, codigo_municipio AS b, 100000 * coalesce(casos, 0) / habitantes AS rate,
        coalesce(casos, 0) AS cases, habitantes
    FROM yearly_population JOIN (SELECT DISTINCT doenca, ano FROM yearly_cases) USING (ano)
        LEFT JOIN yearly_cases USING (doenca, ano, codigo_municipio)
    WHERE ano = 2024
),
country AS (
    SELECT doenca, count(*) AS n, avg(rate) AS mean, sum(cases) / sum(habitantes) AS risk,
        if(min(rate) < max(rate), stddev_pop(rate), NULL) AS deviation
    FROM rates GROUP BY ALL HAVING max(rate) > 0
),
members AS (
    FROM neighbours WHERE a IN (SELECT b FROM rates) UNION SELECT b, b FROM rates
),
pools AS (
    SELECT doenca, a, count(*) AS w, sum(rate) AS total, sum(cases) AS seen,
        sum(habitantes) AS people
    FROM members JOIN rates USING (b) GROUP BY ALL
),
tested AS (
    SELECT *, people * risk AS mu,
        if(w < n, (total - mean * w) / (deviation * sqrt((n * w - w * w) / (n - 1))), NULL) AS z,
        CASE WHEN abs(z) > 2.576 AND z * (seen - mu) > 0 THEN 2 * if(seen = 0, exp(-mu),
            exp(seen - mu + seen * ln(mu / seen)) / sqrt(2 * pi() * seen)
                / (1 - if(seen > mu, mu / (seen + 1), seen / mu))) END AS p
    FROM pools JOIN country USING (doenca)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY doenca ORDER BY needed) AS rank
    FROM (SELECT doenca, p, 2 ** (ceil(16 * log2(greatest(p * n / 0.05, 1))) / 16) AS needed
        FROM tested WHERE p IS NOT NULL)
),
cutoffs AS (SELECT doenca, max(p) AS cutoff FROM ranked WHERE rank >= needed GROUP BY ALL)
SELECT doenca, a AS codigo_municipio, w - 1 AS vizinhos, total / w AS taxa_media, z AS escore_z,
    CASE WHEN p <= cutoff THEN if(z > 0, 'quente', 'frio') ELSE 'neutro' END AS classe
FROM tested LEFT JOIN cutoffs USING (doenca)
