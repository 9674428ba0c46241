SELECT d.cnpj_basico, d.cnpj_ordem, d.municipio,
       coalesce(m.municipio_nome, 'OUTROS') AS municipio_nome,
       TRY_CAST(regexp_extract(m.ibge, '^\d{1,9}$') AS INTEGER) AS municipio_ibge
FROM cadastro_bruto d
LEFT JOIN {{bare_municipality_codes}} m
    ON m.code = regexp_replace(d.municipio, '^[[:space:]]*0*|[[:space:]]+$', '', 'g')
