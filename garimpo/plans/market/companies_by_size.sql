SELECT municipio_nome,
       CASE porte_empresa WHEN '1' THEN 'micro' WHEN '3' THEN 'pequeno' WHEN '5' THEN 'médio/grande'
                          ELSE 'desconhecido' END AS porte,
       count(*) AS quantidade,
       count(*) / sum(count(*)) OVER (PARTITION BY municipio_nome) AS share
FROM {{prepare_companies}}
GROUP BY 1, 2
