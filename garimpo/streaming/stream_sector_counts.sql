WITH offices AS (
    SELECT e.*, m.municipio_nome
    FROM {{upsert_establishments}} e JOIN municipios_dim m ON m.rf = e.municipio
)
SELECT municipio_nome, coalesce(s.secao_nome, 'Outros') AS secao_nome, count(*) AS n_empresas
FROM {{joined_head_offices}} e
LEFT JOIN {{sections}} s ON s.division = left(e.cnae_fiscal_principal, 2)
GROUP BY 1, 2
