SELECT coalesce(uf, '') AS uf,
       coalesce(municipio, '') AS municipio,
       count(*) AS establishments,
       count(*) FILTER (situacao_cadastral = '02' AND matriz_filial = '1') AS active_head_offices
FROM (SELECT DISTINCT * FROM estabelecimento)
GROUP BY 1, 2
