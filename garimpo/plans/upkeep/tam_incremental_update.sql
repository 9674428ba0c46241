WITH offices AS (
    SELECT e.*, m.municipio_nome AS place, DATE '2026-06-01' AS as_of
    FROM {{upsert_establishments}} e JOIN municipios_dim m ON m.rf = e.municipio
), market_rows AS {{scored_offices}}
SELECT place AS municipio_nome, * EXCLUDE (place) FROM {{market_figures}}
