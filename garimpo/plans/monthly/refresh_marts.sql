WITH contents(content, row_count, companies) AS (
    SELECT 'extract', count(*), count(DISTINCT nullif(cnpj_basico, '')) FROM {{extract_region}}
    UNION ALL
    SELECT 'scores', count(*), count(DISTINCT nullif(cnpj_basico, '')) FROM {{score_companies}}
    UNION ALL
    SELECT 'leads', count(*), count(DISTINCT nullif(cnpj_basico, '')) FROM {{qualified_leads}}
    UNION ALL
    SELECT 'sectors', count(*), coalesce(sum(n_empresas), 0) FROM {{sector_counts}}
    UNION ALL
    SELECT 'market', count(*), coalesce(sum(quantidade), 0) FROM {{tam_by_municipality}}
)
SELECT store, output_name, row_count, CAST(companies AS BIGINT) AS companies,
       (SELECT count(*) FROM {{validation_report}} WHERE status <> 'ok') AS warnings
FROM (VALUES
    ('csv', 'empresas_raw', 'extract'),
    ('csv', 'caged_saldo_setores', 'sectors'),
    ('csv', 'empresas_segmentadas', 'scores'),
    ('csv', 'setor_relevante', 'sectors'),
    ('csv', 'distribuicao_score', 'scores'),
    ('csv', 'leads_qualificados', 'leads'),
    ('csv', 'tam_por_municipio', 'market'),
    ('csv', 'setores_ranking', 'sectors'),
    ('table', 'distribuicao_score', 'scores'),
    ('table', 'leads_qualificados', 'leads'),
    ('table', 'tam_por_municipio', 'market'),
    ('table', 'setores_ranking', 'sectors')
) AS outputs(store, output_name, content)
JOIN contents USING (content)
