SELECT cnpj_basico, razao_social,
       count(*) AS branches,
       count(*) FILTER (municipio IN (SELECT rf FROM municipios_dim)) AS regional_branches,
       count(DISTINCT municipio) AS municipalities,
       count(DISTINCT uf) AS states,
       cnpj_basico IN (SELECT cnpj_basico FROM {{qualified_leads}}) AS is_lead
FROM (SELECT DISTINCT * FROM estabelecimento)
LEFT JOIN (SELECT DISTINCT * FROM empresas) USING (cnpj_basico)
WHERE matriz_filial = '2' AND situacao_cadastral = '02'
GROUP BY 1, 2
HAVING bool_or(municipio IN (SELECT rf FROM municipios_dim))
