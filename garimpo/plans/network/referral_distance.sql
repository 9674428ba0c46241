WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {{company_links}}),
routes(company, distance, customer) USING KEY (company) AS (
    SELECT DISTINCT cnpj_basico, 0, cnpj_basico
    FROM prospeccoes WHERE convertido AND cnpj_basico IS NOT NULL
    UNION ALL
    SELECT there, min(distance) + 1, min(customer)
    FROM routes JOIN links ON here = company
    WHERE there NOT IN (SELECT company FROM recurring.routes)
    GROUP BY there
)
SELECT cnpj_basico, distance, customer
FROM {{qualified_leads}} LEFT JOIN routes ON company = cnpj_basico
WHERE distance IS DISTINCT FROM 0
