SELECT cnpj_basico, cnpj_completo, cnae_fiscal_principal, cnae_fiscal_secundaria,
       situacao_cadastral, data_inicio_atividade, municipio, uf, bairro, cep, logradouro, numero,
       complemento, correio_eletronico, ddd1, telefone1, razao_social, natureza_juridica,
       qualificacao_responsavel, porte_empresa, capital_social, qtd_socios, municipio_nome,
       anos_operacao, segmento, secao_cnae, setor_nome, score, score_label, score_ordem,
       faixa_score, ltv_estimado
FROM {{best_rows}}
WHERE score >= 61
