WITH years AS (
    SELECT CAST(year(data_inicio_atividade) AS INTEGER) AS opening_year, count(*) AS quantidade
    FROM {{prepare_companies}}
    WHERE data_inicio_atividade IS NOT NULL
    GROUP BY 1
)
SELECT y.*, (y.quantidade - earlier.quantidade) / earlier.quantidade AS growth
FROM years y
LEFT JOIN years earlier ON earlier.opening_year = y.opening_year - 1
