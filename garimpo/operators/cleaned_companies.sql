-- The relation `raw_rows` with its legal form, size class and capital cleaned.
SELECT * REPLACE (
    coalesce(CAST(TRY_CAST(regexp_extract(
        natureza_juridica, '^[[:space:]]*(\d{1,18})(\.0*)?[[:space:]]*$', 1
    ) AS BIGINT) AS VARCHAR), '') AS natureza_juridica,
    coalesce(CAST(TRY_CAST(regexp_extract(
        porte_empresa, '^[[:space:]]*(\d{1,18})(\.0*)?[[:space:]]*$', 1
    ) AS BIGINT) AS VARCHAR), '') AS porte_empresa,
    (SELECT CASE WHEN abs(cents % 1) = 0.5 THEN CAST(2 * round(cents * 0.5) AS DOUBLE) / 100
                 WHEN cents IS NOT NULL THEN CAST(round(cents) AS DOUBLE) / 100
                 WHEN isfinite(amount) THEN amount
                 ELSE 0 END
     FROM (SELECT regexp_extract(
                      replace(capital_social, ',', '.'),
                      '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
                  ) AS digits,
                  TRY_CAST(digits AS DOUBLE) AS amount,
                  100 * TRY_CAST(digits AS DECIMAL(30, 14)) AS cents)
    ) AS capital_social
)
FROM raw_rows
