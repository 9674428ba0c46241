SELECT m.rf, m.municipio_nome,
       count(p.segmento) AS active,
       count(*) FILTER (p.segmento = 'High Ticket') AS high_ticket,
       100 * high_ticket / nullif(active, 0) AS share_pct,
       CASE WHEN active = 0 THEN 'missing'
            WHEN 50 * high_ticket < active THEN 'below'
            WHEN 4 * high_ticket > active THEN 'above'
            ELSE 'ok' END AS status
FROM municipios_dim m
LEFT JOIN {{prepare_companies}} p ON p.municipio = m.rf
GROUP BY 1, 2
