-- Every pair of linked companies, in both directions.
WITH seats AS (SELECT * FROM {{person_seats}} SEMI JOIN empresas USING (cnpj_basico)),
holdings AS {{ownership_edges}}
SELECT x.cnpj_basico AS here, y.cnpj_basico AS there
FROM seats x JOIN seats y USING (masked_number, name)
WHERE x.cnpj_basico <> y.cnpj_basico
UNION SELECT holder, held FROM holdings
UNION SELECT held, holder FROM holdings
