-- Extraction, cleaning, score and value for the relation `offices`, which has a column `as_of`.
WITH extracted AS {{joined_head_offices}}
SELECT *,
       repeat('0', 14 - length(split_part(cnpj, '.', 1))) || split_part(cnpj, '.', 1)
           AS cnpj_completo,
       30 + IF(setor_nome <> 'Outros', 25, 0) + IF(anos_operacao >= 2, 20, 0)
          + IF(qtd_socios >= 2, 15, 0) + IF(segmento = 'High Ticket', 10, 0) AS score,
       CAST(IF(segmento = 'High Ticket', 48000, 3600) AS BIGINT) AS ltv_estimado
FROM {{classified_rows}}
