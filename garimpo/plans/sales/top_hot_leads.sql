SELECT municipio, municipio_nome,
       CAST(row_number() OVER (
           PARTITION BY municipio
           ORDER BY ltv_estimado DESC, score DESC, capital_social DESC, cnpj_basico
       ) AS INTEGER) AS posicao,
       cnpj_basico, razao_social, setor_nome, score, capital_social, ltv_estimado
FROM {{qualified_leads}}
WHERE score >= 81
QUALIFY posicao <= 20
