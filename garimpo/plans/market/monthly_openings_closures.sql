WITH lives AS {{head_office_lives}},
events AS (
    SELECT uf, opened AS happened, 1 AS step FROM lives
    UNION ALL
    SELECT uf, status_since, -1 FROM lives WHERE situacao_cadastral = '08'
), flows AS (
    SELECT uf, CAST(date_trunc('month', happened) AS DATE) AS month_start,
           count(*) FILTER (step = 1) AS openings, count(*) FILTER (step = -1) AS closures,
           openings - closures AS net
    FROM events
    WHERE uf IS NOT NULL AND happened IS NOT NULL
    GROUP BY 1, 2
)
SELECT f.*,
       CAST(sum(e.net) FILTER (date_diff('month', e.month_start, f.month_start) < 12) AS BIGINT)
           AS net_12m,
       CAST(sum(e.net) AS BIGINT) AS stock
FROM flows f
JOIN flows e ON e.uf = f.uf AND e.month_start <= f.month_start
GROUP BY ALL
