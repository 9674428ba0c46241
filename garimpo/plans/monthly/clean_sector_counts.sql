SELECT * REPLACE (
    coalesce(TRY_CAST(regexp_extract(
        n_empresas, '^[[:space:]]*([+-]?\d{1,18})(\.0*)?[[:space:]]*$', 1
    ) AS BIGINT), 0) AS n_empresas
)
FROM setores_oficiais
WHERE secao_nome IS DISTINCT FROM 'Total'
