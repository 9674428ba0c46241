SELECT cnpj_basico, municipio_nome, secao_cnae, score, ltv_estimado, saldo,
       saldo / (admissoes + demissoes) AS balance_rate
FROM {{qualified_leads}}
JOIN {{employment_balance}} USING (municipio_nome, secao_cnae)
WHERE em_crescimento
