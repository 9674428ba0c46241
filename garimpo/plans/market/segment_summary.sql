WITH summary AS (
    SELECT municipio_nome, segmento, count(*) AS quantidade,
           count(*) FILTER (rich) AS by_capital,
           count(*) FILTER (porte_empresa = '5') AS by_size,
           count(*) FILTER (rich AND porte_empresa = '5') AS by_both,
           sum(count(*)) OVER (PARTITION BY municipio_nome) AS total
    FROM (SELECT *, natureza_juridica IN ('2054', '2062') AND capital_social >= 500000 AS rich
          FROM {{prepare_companies}})
    GROUP BY 1, 2
)
SELECT * EXCLUDE (total),
       CAST(row_number() OVER (ORDER BY total DESC, municipio_nome, segmento) AS INTEGER) AS posicao
FROM summary
