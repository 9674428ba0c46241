-- Only a company that is smaller than all its neighbours can give its name to a group.
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {{company_links}}),
reached(origin, company) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = company WHERE there > origin
)
SELECT cnpj_basico, coalesce(min(origin), cnpj_basico) AS group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM empresas LEFT JOIN reached ON company = cnpj_basico
GROUP BY cnpj_basico
