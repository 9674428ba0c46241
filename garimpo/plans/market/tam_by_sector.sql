SELECT setor_nome,
       count(*) AS quantidade,
       count(*) FILTER (score >= 81) AS hot_leads,
       CAST(sum(ltv_estimado) AS BIGINT) AS ltv_total_estimado,
       CAST(sum(IF(score >= 81, ltv_estimado, 0)) AS BIGINT) AS ltv_hot_leads_estimado,
       sum(ltv_estimado) / sum(sum(ltv_estimado)) OVER () AS ltv_share,
       CAST(row_number() OVER (ORDER BY sum(ltv_estimado) DESC, setor_nome) AS INTEGER) AS posicao
FROM {{regional_scores}}
GROUP BY setor_nome
