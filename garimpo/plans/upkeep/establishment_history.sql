WITH instants AS (
    SELECT *, [situacao_cadastral, municipio, cnae_fiscal] AS tracked
    FROM {{timeline}}
    QUALIFY row_number() OVER (PARTITION BY cnpj, alterado_em ORDER BY mudanca_id DESC) = 1
), marked AS (
    SELECT *,
           lag(operacao, 1, 'D') OVER in_time = 'D'
               OR lag(tracked) OVER in_time IS DISTINCT FROM tracked AS opens,
           lead(alterado_em) OVER in_time AS followed_at
    FROM instants
    WINDOW in_time AS (PARTITION BY cnpj ORDER BY alterado_em NULLS FIRST)
), numbered AS (
    SELECT *,
           CAST(count(*) FILTER (opens) OVER (
               PARTITION BY cnpj ORDER BY alterado_em NULLS FIRST
           ) AS INTEGER) AS version_no
    FROM marked
    WHERE operacao <> 'D'
)
SELECT cnpj, version_no, situacao_cadastral, municipio, cnae_fiscal,
       first(alterado_em ORDER BY alterado_em NULLS FIRST) AS valid_from,
       last(followed_at ORDER BY alterado_em NULLS FIRST) AS valid_to
FROM numbered
GROUP BY ALL
