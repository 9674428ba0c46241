-- The best scored row of each company of the region.
SELECT * FROM {{regional_scores}}
QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY score DESC, cnpj_completo, cnpj) = 1
