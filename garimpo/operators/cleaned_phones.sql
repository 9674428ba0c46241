-- The relation `phone_rows` with its area code and phone as numbers.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(ddd1, '^[[:space:]]*(\d{1,18})(\.0*)?[[:space:]]*$', 1) AS BIGINT)
        AS ddd1,
    TRY_CAST(regexp_extract(telefone1, '^[[:space:]]*(\d{1,18})(\.0*)?[[:space:]]*$', 1) AS BIGINT)
        AS telefone1
)
FROM phone_rows
