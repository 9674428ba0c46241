SELECT * EXCLUDE (alterado_em, operacao)
FROM {{timeline}}
QUALIFY row_number() OVER (
    PARTITION BY cnpj ORDER BY alterado_em DESC NULLS LAST, mudanca_id DESC
) = 1 AND operacao <> 'D'
