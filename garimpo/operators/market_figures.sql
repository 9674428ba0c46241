-- The market measures of the relation `market_rows`, per value of its column `place` and segment.
SELECT place,
       segmento,
       count(*) AS quantidade,
       round_even(10 * sum(score) / count(*), 0) / 10 AS score_medio,
       count(*) FILTER (score >= 81) AS hot_leads,
       CAST(sum(ltv_estimado) AS BIGINT) AS ltv_total_estimado,
       CAST(sum(IF(score >= 81, ltv_estimado, 0)) AS BIGINT) AS ltv_hot_leads_estimado
FROM market_rows
GROUP BY place, segmento
