WITH present AS {{qualified_leads}},
offices AS (
    SELECT *, DATE '2026-06-01' AS as_of
    FROM estabelecimento
    WHERE municipio IS NOT NULL AND municipio NOT IN (SELECT rf FROM municipios_dim)
      AND cnpj_basico NOT IN (SELECT cnpj_basico FROM present)
), gained AS (
    SELECT * FROM {{scored_offices}}
    WHERE score >= 61
    QUALIFY row_number() OVER (PARTITION BY municipio, cnpj_basico ORDER BY score DESC) = 1
)
SELECT municipio,
       count(*) AS new_leads,
       count(*) FILTER (score >= 81) AS new_hot_leads,
       CAST(sum(ltv_estimado) AS BIGINT) AS new_ltv,
       CAST(row_number() OVER (ORDER BY sum(ltv_estimado) DESC, municipio) AS INTEGER) AS posicao
FROM gained
GROUP BY municipio
