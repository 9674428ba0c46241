SELECT held AS cnpj_basico, holder AS top_owner, depth,
       count(*) OVER (PARTITION BY held) AS top_owners
FROM {{ownership_chains}}
WHERE holder NOT IN (SELECT held FROM {{ownership_edges}})
