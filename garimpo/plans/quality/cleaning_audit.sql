WITH inputs AS (
    SELECT 'extract' AS layout, cnpj_basico, natureza_juridica FROM {{extract_region}}
    UNION ALL
    SELECT 'dump', cnpj_basico, natureza_juridica FROM cadastro_bruto
), fates AS (
    SELECT layout,
           CASE WHEN regexp_full_match(natureza_juridica,
                         '[[:space:]]*(1031|1120|1244|1333|3069|3085|3999|4014)[[:space:]]*')
                    THEN 'excluded'
                WHEN cnpj_basico IS NULL THEN 'keyless'
                ELSE 'kept' END AS fate,
           NULL AS segmento
    FROM inputs
    UNION ALL SELECT 'extract', NULL, segmento FROM {{prepare_companies}}
    UNION ALL SELECT 'dump', NULL, segmento FROM {{prepare_registry_dump}}
)
SELECT layout,
       count(fate) AS loaded,
       count(*) FILTER (fate = 'excluded') AS excluded_form,
       count(*) FILTER (fate = 'keyless') AS missing_key,
       count(segmento) AS kept,
       count(*) FILTER (segmento = 'High Ticket') AS high_ticket,
       count(*) FILTER (segmento = 'Low Ticket') AS low_ticket,
       count(*) FILTER (segmento = 'Inativa') AS inactive
FROM (VALUES ('extract'), ('dump')) AS layouts(layout)
LEFT JOIN fates USING (layout)
GROUP BY layout
