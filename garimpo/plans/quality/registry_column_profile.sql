-- The row of nulls that the outer join adds keeps the columns of an empty table in the result.
WITH cells AS (
    SELECT 'estabelecimento' AS table_name, * FROM (
        SELECT t.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS stored FROM estabelecimento) t ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stored))))
    UNION ALL
    SELECT 'empresas', * FROM (
        SELECT t.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS stored FROM empresas) t ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stored))))
    UNION ALL
    SELECT 'socios', * FROM (
        SELECT t.* FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS stored FROM socios) t ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stored))))
)
SELECT table_name, column_name,
       count(stored) AS row_count,
       count(stored) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count,
       CAST(min(length(cell)) AS INTEGER) AS min_length,
       CAST(max(length(cell)) AS INTEGER) AS max_length
FROM cells
GROUP BY 1, 2
