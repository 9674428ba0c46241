SELECT CAST(points AS INTEGER) AS cut,
       count(score) AS leads,
       count(*) FILTER (segmento = 'High Ticket') AS high_ticket,
       CAST(coalesce(sum(ltv_estimado), 0) AS BIGINT) AS ltv,
       count(*) FILTER (score = points) AS at_cut
FROM range(101) AS cuts(points)
LEFT JOIN {{best_rows}} ON score >= points
GROUP BY points
