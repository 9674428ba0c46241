SELECT 'tam_por_municipio' AS tabela, municipio_nome, segmento AS categoria, quantidade,
       score_medio, hot_leads, ltv_total_estimado, ltv_hot_leads_estimado, NULL AS ano_referencia
FROM {{tam_by_municipality}}
UNION ALL
SELECT 'setores_ranking', municipio_nome, secao_nome, n_empresas,
       NULL, NULL, NULL, NULL, ano_referencia
FROM {{sector_counts}}
