WITH newest AS (
    SELECT cnpj_basico, razao_social, natureza_juridica, qualificacao_responsavel, porte_empresa,
           capital_social, remessa
    FROM {{load_company_files}}
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY remessa DESC, linha_id DESC) = 1
), same AS (
    SELECT * EXCLUDE (remessa) FROM newest INTERSECT SELECT * FROM empresas
)
SELECT *, CASE WHEN cnpj_basico NOT IN (SELECT cnpj_basico FROM empresas) THEN 'inserted'
               WHEN cnpj_basico NOT IN (SELECT cnpj_basico FROM same) THEN 'updated'
               ELSE 'unchanged' END AS outcome
FROM newest
UNION ALL
SELECT DISTINCT *, NULL, 'unchanged' FROM empresas ANTI JOIN newest USING (cnpj_basico)
