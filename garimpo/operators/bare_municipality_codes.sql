-- The region by code without padding and leading zeros; of equal codes the smallest spelling wins.
SELECT regexp_replace(rf, '^[[:space:]]*0*|[[:space:]]+$', '', 'g') AS code, municipio_nome, ibge
FROM municipios_dim
QUALIFY row_number() OVER (PARTITION BY code ORDER BY rf) = 1
