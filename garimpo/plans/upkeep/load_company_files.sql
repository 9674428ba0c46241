WITH judged AS (
    SELECT *,
           CASE WHEN coalesce(linha, '') = '' THEN 'blank'
                WHEN NOT regexp_full_match(linha, '"([^"]|"")*"(;"([^"]|"")*"){5}') THEN 'malformed'
                WHEN NOT regexp_matches(linha, '^"\d{8}";') THEN 'bad_key'
                ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' THEN [
               nullif(replace(field, '""', '"'), '')
               FOR field IN regexp_extract_all(linha, '"((?:[^"]|"")*)"', 1)
           ] END AS fields
    FROM empresas_linhas
)
SELECT linha_id, remessa, outcome, fields[1] AS cnpj_basico, fields[2] AS razao_social,
       fields[3] AS natureza_juridica, fields[4] AS qualificacao_responsavel,
       fields[5] AS porte_empresa, fields[6] AS capital_social
FROM judged
