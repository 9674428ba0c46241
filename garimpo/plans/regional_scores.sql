-- The region's scored rows with all their working columns.
WITH offices AS (
    SELECT e.*, m.municipio_nome, DATE '2026-06-01' AS as_of
    FROM estabelecimento e JOIN municipios_dim m ON m.rf = e.municipio
), phone_rows AS {{scored_offices}}
SELECT *,
       CASE WHEN score > 80 THEN 4 WHEN score > 60 THEN 3 WHEN score > 30 THEN 2 ELSE 1 END
           AS score_ordem,
       ['Frio', 'Morno', 'Quente', 'Hot Lead'][score_ordem] AS score_label,
       concat((score - 1) // 10 * 10 + 1, '-', (score + 9) // 10 * 10) AS faixa_score
FROM {{cleaned_phones}}
