SELECT *,
       CAST(row_number() OVER (ORDER BY n_empresas DESC, municipio_nome, secao_nome) AS INTEGER)
           AS posicao
FROM {{sector_counts}}
