WITH scored AS {{score_companies}},
signed AS (
    SELECT DISTINCT segmento, contato_id, ticket_mensal, meses_contrato
    FROM prospeccoes JOIN scored USING (cnpj_basico)
    WHERE convertido AND ticket_mensal > 0 AND meses_contrato > 0
), valued AS (
    SELECT segmento, count(contato_id) AS contracts, avg(ticket_mensal) AS mean_ticket,
           avg(meses_contrato) AS mean_months, mean_ticket * mean_months AS ltv,
           (SELECT count(*) FROM scored WHERE scored.segmento = segments.segmento) AS quantidade
    FROM (VALUES ('High Ticket'), ('Low Ticket')) AS segments(segmento)
    LEFT JOIN signed USING (segmento)
    GROUP BY segments.segmento
)
SELECT *, quantidade * ltv AS market_value FROM valued
