SELECT CAST(row_number() OVER (ORDER BY total DESC, secao_nome) AS INTEGER) AS posicao,
       secao_nome,
       CAST(total AS BIGINT) AS n_empresas,
       100 * total / sum(total) OVER () AS share_pct,
       CAST(20 * total // max(total) OVER () AS INTEGER) AS bar_length
FROM (SELECT secao_nome, sum(n_empresas) AS total FROM {{sector_counts}} GROUP BY secao_nome)
QUALIFY posicao <= 10
