WITH steps AS (
    SELECT *, IF(operacao = 'D', 'deleted', situacao_cadastral) AS status_after,
           lag(status_after) OVER in_time AS status_before,
           row_number() OVER in_time AS step
    FROM {{timeline}}
    WINDOW in_time AS (PARTITION BY cnpj ORDER BY alterado_em NULLS FIRST, mudanca_id)
)
SELECT mudanca_id, cnpj, alterado_em,
       IF(status_after = '02', 'reactivated', 'deactivated') AS alert, status_before, status_after
FROM steps
WHERE step > 1
  AND (status_before IS DISTINCT FROM '02') <> (status_after IS DISTINCT FROM '02')
