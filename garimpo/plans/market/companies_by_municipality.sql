SELECT municipio_nome, count(*) AS quantidade, count(DISTINCT cnpj_basico) AS companies,
       CAST(row_number() OVER (ORDER BY count(*) DESC, municipio_nome) AS INTEGER) AS posicao
FROM {{extract_region}}
GROUP BY municipio_nome
