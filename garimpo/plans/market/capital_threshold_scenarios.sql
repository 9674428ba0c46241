WITH scenarios AS (
    SELECT CAST(unnest([100000, 250000, 500000, 1000000, 5000000]) AS BIGINT) AS threshold
), redone AS (
    SELECT threshold, cnpj_basico,
           porte_empresa = '5'
               OR natureza_juridica IN ('2054', '2062') AND capital_social >= threshold AS high,
           score - IF(segmento = 'High Ticket', 10, 0) + IF(high, 10, 0) AS new_score
    FROM scenarios, {{score_companies}}
)
SELECT threshold,
       count(*) FILTER (high) AS high_ticket,
       count(*) FILTER (new_score >= 81) AS hot_leads,
       count(DISTINCT cnpj_basico) FILTER (new_score >= 61) AS leads,
       48000 * high_ticket + 3600 * count(*) FILTER (NOT high) AS ltv_total_estimado
FROM scenarios LEFT JOIN redone USING (threshold)
GROUP BY threshold
