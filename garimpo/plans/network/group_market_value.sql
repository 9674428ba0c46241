SELECT group_id, group_size,
       count(*) AS leads,
       count(*) FILTER (score >= 81) AS hot_leads,
       count(DISTINCT municipio) AS municipalities,
       CAST(sum(ltv_estimado) AS BIGINT) AS ltv,
       first(cnpj_basico ORDER BY score DESC, ltv_estimado DESC, cnpj_basico) AS first_lead
FROM {{qualified_leads}}
JOIN {{economic_groups}} USING (cnpj_basico)
GROUP BY 1, 2
HAVING count(*) >= 2
