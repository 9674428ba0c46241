SELECT holder AS cnpj_basico,
       count(*) AS companies,
       count(score) AS leads,
       count(score) FILTER (depth = 1) AS direct_leads,
       CAST(sum(ltv_estimado) AS BIGINT) AS ltv
FROM {{ownership_chains}}
LEFT JOIN {{qualified_leads}} l ON l.cnpj_basico = held
GROUP BY holder
HAVING count(score) > 0
