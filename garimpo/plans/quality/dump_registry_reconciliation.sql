WITH registered AS (
    SELECT repeat('0', 14 - length(split_part(cnpj, '.', 1))) || split_part(cnpj, '.', 1)
               AS cnpj_completo,
           count(*) FILTER (situacao_cadastral = '02') > 0 AS registry_active
    FROM estabelecimento
    GROUP BY 1
)
SELECT cnpj_completo, count(*) AS dump_rows, bool_or(segmento <> 'Inativa') AS dump_active,
       registry_active,
       CASE WHEN registry_active IS NULL THEN 'not_in_registry'
            WHEN dump_active AND bool_or(segmento = 'Inativa') THEN 'dump_conflict'
            WHEN dump_active <> registry_active THEN 'status_differs'
            ELSE 'agree' END AS verdict
FROM {{prepare_registry_dump}}
LEFT JOIN registered USING (cnpj_completo)
WHERE cnpj_completo IS NOT NULL
GROUP BY cnpj_completo, registry_active
