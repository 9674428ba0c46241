-- The distinct pairs of a company and a person who is identified by number and name.
SELECT DISTINCT cnpj_basico, cnpj_cpf_socio AS masked_number, upper(trim(nome_socio, ' ')) AS name
FROM socios
WHERE identificador_de_socio = '2' AND cnpj_cpf_socio <> '' AND trim(nome_socio, ' ') <> ''
