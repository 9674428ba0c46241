SELECT coalesce(e.cnae_fiscal, '') AS cnae_fiscal, s.secao_cnae,
       coalesce(s.setor_nome, 'Outros') AS setor_nome, count(*) AS establishments
FROM estabelecimento e
LEFT JOIN {{sections}} s ON s.division = left(e.cnae_fiscal, 2)
GROUP BY 1, 2, 3
