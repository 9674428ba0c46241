SELECT municipio, municipio_nome, spelling AS bairro,
       count(*) AS leads,
       count(*) FILTER (score >= 81) AS hot_leads,
       CAST(sum(ltv_estimado) AS BIGINT) AS ltv,
       CAST(row_number() OVER (PARTITION BY municipio ORDER BY ltv DESC, spelling) AS INTEGER)
           AS posicao
FROM (SELECT *, trim(regexp_replace(upper(bairro), ' +', ' ', 'g'), ' ') AS spelling
      FROM {{qualified_leads}})
WHERE spelling <> ''
GROUP BY 1, 2, 3
QUALIFY posicao <= 5
