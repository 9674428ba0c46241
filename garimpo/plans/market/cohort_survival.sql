SELECT CAST(year(opened) AS INTEGER) AS opening_year,
       horizon_years,
       count(*) AS at_risk,
       count(*) FILTER (situacao_cadastral = '02' OR status_since >= opened + 365 * horizon_years)
           AS survivors,
       survivors / at_risk AS survival_rate
FROM (SELECT *, unnest([1, 2, 5]) AS horizon_years FROM {{head_office_lives}})
WHERE (situacao_cadastral = '02' OR status_since >= opened)
  AND opened + 365 * horizon_years <= DATE '2026-06-01'
GROUP BY 1, 2
