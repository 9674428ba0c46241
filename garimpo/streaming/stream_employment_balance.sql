SELECT coalesce(m.municipio_nome, 'OUTROS') AS municipio_nome,
       CAST(date_trunc('month', data_movimento) AS DATE) AS month_start,
       count(*) FILTER (movimento = 1) AS admissoes,
       count(*) FILTER (movimento = -1) AS demissoes,
       admissoes - demissoes AS saldo,
       count(*) FILTER (CAST(make_timestamp(epoch_us(declarado_em)) AS DATE) > data_movimento + 30)
           AS declared_late
FROM (SELECT DISTINCT * FROM movimentos_emprego) j
LEFT JOIN {{bare_municipality_codes}} m ON m.code = ltrim(CAST(j.municipio AS VARCHAR), '0')
WHERE movimento IN (1, -1) AND data_movimento IS NOT NULL
GROUP BY 1, 2
