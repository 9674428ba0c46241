WITH pieces AS (
    SELECT cnpj,
           unnest(list_append(string_split(cnae_fiscal_secundaria, ','), cnae_fiscal)) AS piece
    FROM estabelecimento
    WHERE situacao_cadastral = '02'
), activities AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS having_code
    FROM (SELECT DISTINCT cnpj, trim(piece, ' ') AS code FROM pieces)
    WHERE regexp_full_match(code, '\d{7}')
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together,
       a.having_code AS with_a, b.having_code AS with_b,
       count(*) * (SELECT count(DISTINCT cnpj) FROM activities) / (with_a * with_b) AS lift
FROM activities a
JOIN activities b ON a.cnpj = b.cnpj AND a.code < b.code
GROUP BY a.code, b.code, a.having_code, b.having_code
HAVING count(*) >= 2
