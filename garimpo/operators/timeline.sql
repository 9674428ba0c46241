-- Each distinct snapshot row and valid change; the snapshot has no time and no change id.
SELECT cnpj, cnpj_basico, matriz_filial, situacao_cadastral, data_inicio_atividades, cnae_fiscal,
       uf, municipio, mudanca_id, alterado_em, operacao
FROM estabelecimento_mudancas
WHERE alterado_em IS NOT NULL AND operacao IN ('I', 'U', 'D')
UNION
SELECT cnpj, cnpj_basico, matriz_filial, situacao_cadastral, data_inicio_atividades, cnae_fiscal,
       uf, municipio, NULL, NULL, 'snapshot'
FROM estabelecimento
