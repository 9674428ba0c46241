WITH levels AS (
    SELECT score,
           count(DISTINCT cnpj_basico) AS companies,
           count(DISTINCT cnpj_basico) FILTER (convertido IS NOT NULL) AS decided,
           count(DISTINCT cnpj_basico) FILTER (convertido) AS won
    FROM {{best_rows}} LEFT JOIN prospeccoes USING (cnpj_basico)
    GROUP BY score
)
SELECT *,
       won / nullif(decided, 0) AS rate,
       rate / (nullif(sum(won) OVER (), 0) / sum(decided) OVER ()) AS lift,
       sum(won) OVER (ORDER BY score DESC) / nullif(sum(won) OVER (), 0) AS captured
FROM levels
