WITH prepared AS {{prepare_companies}},
leads AS {{qualified_leads}},
findings(check_name, subject, figure, lowest, highest) AS (
    SELECT 'volume', municipio_nome,
           (SELECT count(*) FROM prepared p WHERE p.municipio_nome = v.municipio_nome),
           minimo, maximo
    FROM volumes_esperados v
    UNION ALL
    SELECT 'high_ticket_share', 'all',
           100 * count(*) FILTER (segmento = 'High Ticket') / nullif(count(*), 0), 2, 25
    FROM prepared
    UNION ALL SELECT 'score_min', 'all', min(score), 61, 100 FROM leads
    UNION ALL SELECT 'score_max', 'all', max(score), 61, 100 FROM leads
    UNION ALL
    SELECT 'duplicate_leads', 'all', count(*) - count(DISTINCT cnpj_basico), 0, 0 FROM leads
)
SELECT check_name, subject, CAST(figure AS DOUBLE) AS observed,
       CAST(lowest AS DOUBLE) AS lower_bound, CAST(highest AS DOUBLE) AS upper_bound,
       CASE WHEN check_name = 'volume' AND figure = 0 THEN 'missing'
            WHEN check_name = 'high_ticket_share' AND figure IS NULL THEN 'missing'
            WHEN figure < lowest THEN 'below'
            WHEN figure > highest THEN 'above'
            ELSE 'ok' END AS status
FROM findings
