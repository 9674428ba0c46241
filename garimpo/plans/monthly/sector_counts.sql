SELECT municipio_nome,
       coalesce(s.secao_nome, 'Outros') AS secao_nome,
       count(*) AS n_empresas,
       '2026' AS ano_referencia
FROM {{extract_region}} e
LEFT JOIN {{sections}} s ON s.division = left(e.cnae_fiscal_principal, 2)
GROUP BY 1, 2
