SELECT segmento,
       count(score) AS quantidade,
       count(*) FILTER (score >= 81) AS hot_leads,
       worth * quantidade AS ltv_total_estimado,
       worth * hot_leads AS ltv_hot_leads_estimado
FROM (VALUES ('High Ticket', 48000), ('Low Ticket', 3600)) AS segments(segmento, worth)
LEFT JOIN {{score_companies}} USING (segmento)
GROUP BY segmento, worth
