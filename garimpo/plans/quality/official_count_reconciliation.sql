WITH counted AS (
    SELECT m.ibge, p.secao_cnae, count(*) AS companies
    FROM {{prepare_companies}} p JOIN municipios_dim m ON m.rf = p.municipio
    GROUP BY 1, 2
)
SELECT ibge, secao_cnae, max(n_empresas) AS official, coalesce(max(companies), 0) AS registry,
       registry - official AS difference, registry / nullif(official, 0) AS ratio
FROM {{clean_sector_counts}}
LEFT JOIN counted USING (ibge, secao_cnae)
WHERE ano_referencia = '2025' AND secao_cnae IS NOT NULL
GROUP BY 1, 2
