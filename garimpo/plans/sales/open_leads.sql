SELECT cnpj_basico, municipio_nome, score, ltv_estimado,
       count(DISTINCT contato_id) AS contacts,
       max(contatado_em) AS last_contact,
       row_number() OVER (ORDER BY score DESC, ltv_estimado DESC, cnpj_basico) AS posicao
FROM {{qualified_leads}}
LEFT JOIN prospeccoes USING (cnpj_basico)
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (convertido OR contatado_em >= TIMESTAMPTZ '2026-11-01 00:00:00+00') = 0
