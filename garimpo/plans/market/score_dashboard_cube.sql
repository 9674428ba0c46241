SELECT municipio_nome, segmento, setor_nome, faixa_score,
       count(*) AS quantidade,
       count(DISTINCT cnpj_basico) AS companies,
       avg(score) AS score_mean,
       CAST(sum(ltv_estimado) AS BIGINT) AS ltv_total_estimado
FROM {{regional_scores}}
GROUP BY CUBE (municipio_nome, segmento, setor_nome, faixa_score)
HAVING count(*) > 0
