SELECT cnpj_basico, 'no_company' AS issue, count(DISTINCT cnpj) AS affected
FROM estabelecimento ANTI JOIN empresas USING (cnpj_basico) GROUP BY 1
UNION ALL
SELECT DISTINCT cnpj_basico, 'no_establishment', 1
FROM empresas ANTI JOIN estabelecimento USING (cnpj_basico)
UNION ALL
SELECT cnpj_basico, 'no_head_office', count(DISTINCT cnpj)
FROM estabelecimento GROUP BY 1 HAVING count(*) FILTER (matriz_filial = '1') = 0
UNION ALL
SELECT cnpj_basico, 'several_head_offices', count(DISTINCT cnpj)
FROM estabelecimento WHERE matriz_filial = '1' GROUP BY 1 HAVING count(DISTINCT cnpj) > 1
UNION ALL
SELECT cnpj_basico, 'repeated_company', count(*) - 1
FROM empresas GROUP BY 1 HAVING count(*) > 1
UNION ALL
SELECT cnpj_basico, 'repeated_establishment', count(*) - count(DISTINCT cnpj)
FROM estabelecimento GROUP BY 1 HAVING count(*) > count(DISTINCT cnpj)
UNION ALL
SELECT cnpj_basico, 'orphan_partners', count(*)
FROM socios ANTI JOIN empresas USING (cnpj_basico) GROUP BY 1
