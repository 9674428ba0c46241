SELECT remessa, arquivo,
       count(*) AS line_count,
       count(*) FILTER (outcome = 'ok') AS accepted,
       count(*) FILTER (outcome = 'blank') AS blank,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'bad_key') AS bad_key,
       count(DISTINCT cnpj_basico) AS companies
FROM {{load_company_files}} JOIN empresas_linhas USING (linha_id, remessa)
GROUP BY 1, 2
