WITH offices AS (
    SELECT * REPLACE (coalesce(uf, '') AS uf, coalesce(municipio, '') AS municipio),
           DATE '2026-06-01' AS as_of
    FROM estabelecimento
), market_rows AS (
    SELECT *, unnest([['municipality', uf, municipio], ['state', uf], ['country']]) AS place
    FROM {{scored_offices}}
)
SELECT place[1] AS geo_level, place[2] AS uf, place[3] AS municipio, * EXCLUDE (place)
FROM {{market_figures}}
