WITH extracted AS (
    SELECT *, data_abertura AS data_inicio_atividade, cnae_fiscal AS cnae_fiscal_principal,
           DATE '2026-06-01' AS as_of, split_part(cnpj_basico, '.', 1) AS root,
           split_part(cnpj_ordem, '.', 1) AS branch, split_part(cnpj_dv, '.', 1) AS check_digits
    FROM cadastro_bruto
    WHERE cnpj_basico IS NOT NULL
), phone_rows AS {{classified_rows}}
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, razao_social, natureza_juridica, porte_empresa,
       capital_social, situacao_cadastral, data_inicio_atividade AS data_abertura, cnae_fiscal, uf,
       municipio, ddd1, telefone1,
       CASE WHEN cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL
            THEN repeat('0', 8 - length(root)) || root || repeat('0', 4 - length(branch)) || branch
                 || repeat('0', 2 - length(check_digits)) || check_digits END AS cnpj_completo,
       anos_operacao, 'Desconhecido' AS municipio_nome, segmento, secao_cnae, setor_nome
FROM {{cleaned_phones}}
