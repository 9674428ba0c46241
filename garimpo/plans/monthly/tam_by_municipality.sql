WITH market_rows AS (SELECT *, municipio_nome AS place FROM {{regional_scores}})
SELECT place AS municipio_nome,
       * EXCLUDE (place, total),
       CAST(row_number() OVER (ORDER BY total DESC, place, segmento) AS INTEGER) AS posicao
FROM (SELECT *, sum(quantidade) OVER (PARTITION BY place) AS total FROM {{market_figures}})
