SELECT DISTINCT mudanca_id, contato_id, cnpj_basico,
       (epoch_us(contatado_em) - epoch_us(alterado_em)) // 1000000 AS delay_seconds, convertido
FROM estabelecimento_mudancas JOIN prospeccoes USING (cnpj_basico)
WHERE operacao IN ('I', 'U') AND matriz_filial = '1' AND situacao_cadastral = '02'
  AND contatado_em >= alterado_em AND delay_seconds < 168 * 3600
