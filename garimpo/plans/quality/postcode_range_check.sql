WITH offices AS (
    SELECT DISTINCT cnpj, municipio, cep,
           nullif(regexp_extract(regexp_replace(cep, '[- ]', '', 'g'), '^(\d{5})\d{3}$', 1), '')
               AS prefix,
           coalesce(municipio IN (SELECT rf FROM municipios_dim), false) AS in_region
    FROM estabelecimento
), spans AS (
    SELECT * FROM municipios_dim
    WHERE regexp_full_match(cep_inicio, '\d{5}') AND regexp_full_match(cep_fim, '\d{5}')
)
SELECT cnpj, municipio, cep, CAST(count(rf) AS INTEGER) AS ranges,
       CASE WHEN prefix IS NULL THEN 'bad_postcode'
            WHEN NOT in_region THEN 'filed_outside'
            WHEN bool_or(rf = municipio) THEN 'match'
            WHEN count(rf) > 0 THEN 'other_municipality'
            ELSE 'out_of_range' END AS verdict
FROM offices
LEFT JOIN spans ON prefix BETWEEN cep_inicio AND cep_fim
GROUP BY cnpj, municipio, cep, prefix, in_region
HAVING in_region OR count(rf) > 0
