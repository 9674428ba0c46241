WITH cutoffs AS (
    SELECT CAST(DATE '2026-06-01' + to_months(CAST(step AS INTEGER)) AS DATE) AS cutoff
    FROM range(7) AS steps(step)
), counted AS (
    SELECT cutoff, cnpj, municipio AS rf
    FROM cutoffs
    JOIN {{timeline}} ON alterado_em IS NULL OR epoch_us(alterado_em) < epoch_us(cutoff)
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, cnpj ORDER BY alterado_em DESC NULLS LAST, mudanca_id DESC
    ) = 1 AND operacao <> 'D' AND situacao_cadastral = '02' AND matriz_filial = '1'
)
SELECT rf, municipio_nome, cutoff, count(cnpj) AS active_head_offices,
       count(cnpj) - lag(count(cnpj)) OVER (PARTITION BY rf ORDER BY cutoff) AS net_change
FROM (SELECT * FROM municipios_dim, cutoffs)
LEFT JOIN counted USING (rf, cutoff)
GROUP BY 1, 2, 3
