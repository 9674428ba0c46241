SELECT municipio_nome, secao_nome, n_empresas,
       n_empresas / sum(n_empresas) OVER (PARTITION BY municipio_nome) AS local_share,
       sum(n_empresas) OVER (PARTITION BY secao_nome) / sum(n_empresas) OVER () AS region_share,
       local_share / region_share AS quotient
FROM {{sector_counts}}
