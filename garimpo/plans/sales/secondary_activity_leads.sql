WITH near_misses AS (
    SELECT *, trim(unnest(string_split(cnae_fiscal_secundaria, ',')), ' ') AS code
    FROM {{best_rows}}
    WHERE setor_nome = 'Outros' AND score BETWEEN 36 AND 60
)
SELECT cnpj_basico, municipio_nome, segmento, score, score + 25 AS potential_score,
       CAST(count(DISTINCT code) AS INTEGER) AS relevant_codes, min(code) AS first_code
FROM near_misses
WHERE regexp_full_match(code, '\d{7}')
  AND left(code, 2) IN (SELECT division FROM {{sections}} s WHERE s.setor_nome <> 'Outros')
GROUP BY 1, 2, 3, 4
