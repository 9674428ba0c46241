-- Each distinct head office with its opening date and the date of its status.
SELECT DISTINCT cnpj, cnpj_basico, uf, situacao_cadastral,
       CASE WHEN regexp_full_match(data_inicio_atividades, '\d{8}')
                 AND data_inicio_atividades >= '0001'
            THEN CAST(try_strptime(data_inicio_atividades, '%Y%m%d') AS DATE) END AS opened,
       CASE WHEN regexp_full_match(data_situacao_cadastral, '\d{8}')
                 AND data_situacao_cadastral >= '0001'
            THEN CAST(try_strptime(data_situacao_cadastral, '%Y%m%d') AS DATE) END AS status_since
FROM estabelecimento
WHERE matriz_filial = '1'
