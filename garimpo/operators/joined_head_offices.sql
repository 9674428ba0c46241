-- The extraction, applied to the establishments in the relation `offices`.
SELECT o.* EXCLUDE (cnae_fiscal, data_inicio_atividades),
       o.cnae_fiscal AS cnae_fiscal_principal,
       o.data_inicio_atividades AS data_inicio_atividade,
       c.* EXCLUDE (cnpj_basico),
       (SELECT count(*) FROM socios s WHERE s.cnpj_basico = o.cnpj_basico) AS qtd_socios
FROM offices o
JOIN empresas c ON c.cnpj_basico = o.cnpj_basico
WHERE o.situacao_cadastral = '02' AND o.matriz_filial = '1'
  AND c.natureza_juridica NOT IN ('1031', '1120', '1244', '1333', '3069', '3085', '3999', '4014')
