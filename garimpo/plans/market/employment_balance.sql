SELECT m.municipio_nome, s.secao_cnae, s.setor_nome,
       count(*) FILTER (movimento = 1) AS admissoes,
       count(*) FILTER (movimento = -1) AS demissoes,
       admissoes - demissoes AS saldo,
       admissoes > demissoes AS em_crescimento
FROM (SELECT DISTINCT * FROM movimentos_emprego WHERE movimento IN (1, -1)) j
JOIN {{bare_municipality_codes}} m ON m.code = ltrim(CAST(j.municipio AS VARCHAR), '0')
JOIN {{sections}} s ON s.division = left(j.cnae_fiscal, 2)
GROUP BY 1, 2, 3
