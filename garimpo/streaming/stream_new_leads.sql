WITH present AS {{qualified_leads}},
offices AS (
    SELECT c.*, m.municipio_nome, CAST(make_timestamp(epoch_us(alterado_em)) AS DATE) AS as_of
    FROM estabelecimento_mudancas c JOIN municipios_dim m ON m.rf = c.municipio
    WHERE operacao IN ('I', 'U') AND alterado_em IS NOT NULL
)
SELECT cnpj_basico, mudanca_id, alterado_em, municipio_nome, segmento, score, ltv_estimado
FROM {{scored_offices}} ANTI JOIN present USING (cnpj_basico)
WHERE score >= 61
QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY alterado_em, mudanca_id) = 1
