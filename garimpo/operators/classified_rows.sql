-- Cleaning, segment and sector for the relation `extracted`, whose column `as_of` dates the ages.
WITH raw_rows AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(data_inicio_atividade, '\d{8}')
                  AND data_inicio_atividade >= '0001'
             THEN CAST(try_strptime(data_inicio_atividade, '%Y%m%d') AS DATE)
        END AS data_inicio_atividade)
    FROM extracted
    WHERE NOT regexp_full_match(coalesce(natureza_juridica, ''),
        '[[:space:]]*(1031|1120|1244|1333|3069|3085|3999|4014)[[:space:]]*')
)
SELECT c.*,
       date_diff('day', data_inicio_atividade, as_of) / 365 AS anos_operacao,
       CASE WHEN NOT regexp_full_match(upper(coalesce(situacao_cadastral, '')),
                                       '[[:space:]]*(02|2|ATIVA|ACTIVE)[[:space:]]*')
                THEN 'Inativa'
            WHEN porte_empresa = '5' THEN 'High Ticket'
            WHEN natureza_juridica IN ('2054', '2062') AND capital_social >= 500000
                THEN 'High Ticket'
            ELSE 'Low Ticket' END AS segmento,
       s.secao_cnae,
       coalesce(s.setor_nome, 'Outros') AS setor_nome
FROM {{cleaned_companies}} c
LEFT JOIN {{sections}} s ON s.division = left(c.cnae_fiscal_principal, 2)
