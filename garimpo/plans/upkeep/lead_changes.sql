WITH earlier AS {{qualified_leads}},
offices AS (
    SELECT e.*, m.municipio_nome, DATE '2026-12-01' AS as_of
    FROM {{upsert_establishments}} e JOIN municipios_dim m ON m.rf = e.municipio
), later AS (
    SELECT * FROM {{scored_offices}}
    WHERE score >= 61
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY -score, cnpj_completo, cnpj) = 1
)
SELECT cnpj_basico,
       CASE WHEN e.score IS NULL THEN 'entered' WHEN l.score IS NULL THEN 'left' ELSE 'changed' END
           AS change_type,
       e.score AS score_before, l.score AS score_after,
       e.municipio_nome AS municipio_before, l.municipio_nome AS municipio_after,
       coalesce(l.ltv_estimado, 0) - coalesce(e.ltv_estimado, 0) AS ltv_delta
FROM earlier e FULL JOIN later l USING (cnpj_basico)
WHERE e.score IS DISTINCT FROM l.score OR e.municipio_nome <> l.municipio_nome
