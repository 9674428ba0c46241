-- Which registered company directly owns which other one.
SELECT DISTINCT left(cnpj_cpf_socio, 8) AS holder, cnpj_basico AS held
FROM socios
WHERE identificador_de_socio = '1' AND regexp_full_match(cnpj_cpf_socio, '\d{14}')
  AND holder <> held
  AND holder IN (SELECT cnpj_basico FROM empresas)
  AND held IN (SELECT cnpj_basico FROM empresas)
