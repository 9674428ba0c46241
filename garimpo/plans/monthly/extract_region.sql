WITH offices AS (
    SELECT e.*, m.municipio_nome FROM estabelecimento e JOIN municipios_dim m ON m.rf = e.municipio
)
SELECT cnpj_basico, cnpj, cnae_fiscal_principal, cnae_fiscal_secundaria, situacao_cadastral,
       data_inicio_atividade, municipio, uf, bairro, cep, logradouro, numero, complemento,
       correio_eletronico, ddd1, telefone1, razao_social, natureza_juridica,
       qualificacao_responsavel, porte_empresa, capital_social, qtd_socios, municipio_nome
FROM {{joined_head_offices}}
