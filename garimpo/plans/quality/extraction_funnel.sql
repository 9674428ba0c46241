WITH regional AS (
    SELECT * FROM estabelecimento WHERE municipio IN (SELECT rf FROM municipios_dim)
), passing(step_no, cnpj_basico) AS (
    SELECT 1, cnpj_basico FROM estabelecimento
    UNION ALL SELECT 2, cnpj_basico FROM regional
    UNION ALL SELECT 3, cnpj_basico FROM regional WHERE situacao_cadastral = '02'
    UNION ALL
    SELECT 4, cnpj_basico FROM regional WHERE situacao_cadastral = '02' AND matriz_filial = '1'
    UNION ALL SELECT 5, cnpj_basico FROM {{extract_region}}
    UNION ALL SELECT 6, cnpj_basico FROM {{prepare_companies}}
    UNION ALL SELECT 7, cnpj_basico FROM {{score_companies}} WHERE score >= 61
    UNION ALL SELECT 8, cnpj_basico FROM {{qualified_leads}}
), counted AS (
    SELECT step_no, step, count(cnpj_basico) AS row_count, count(DISTINCT cnpj_basico) AS companies
    FROM (VALUES (1, 'registry'), (2, 'region'), (3, 'active'), (4, 'head_office'),
                 (5, 'extracted'), (6, 'cleaned'), (7, 'qualified'), (8, 'leads')
    ) AS steps(step_no, step)
    LEFT JOIN passing USING (step_no)
    GROUP BY 1, 2
)
SELECT *, lag(companies, 1, companies) OVER (ORDER BY step_no) - companies AS companies_lost
FROM counted
