WITH leads AS (SELECT cnpj FROM {{best_rows}} WHERE score >= 61),
phone_rows AS (SELECT DISTINCT * FROM estabelecimento),
details AS (
    SELECT cnpj, cnpj_basico,
           nullif(regexp_extract(lower(trim(correio_eletronico, ' ')), '^[^@]+@[^@]+$'), '')
               AS email,
           CASE WHEN ddd1 > 0 AND telefone1 > 0 THEN concat(ddd1, '-', telefone1) END AS phone
    FROM {{cleaned_phones}}
), counted AS (
    SELECT cnpj_basico, email, phone,
           (SELECT count(DISTINCT o.cnpj_basico) FROM details o WHERE o.email = d.email)
               AS email_companies,
           (SELECT count(DISTINCT o.cnpj_basico) FROM details o WHERE o.phone = d.phone)
               AS phone_companies
    FROM details d JOIN leads USING (cnpj)
)
SELECT *, email_companies = 1 OR phone_companies = 1 AS direct_contact FROM counted
