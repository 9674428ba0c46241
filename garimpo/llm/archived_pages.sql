-- What the archives hold for each page: its payload, or a reference to the page that has the same.
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    IF(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
    IF(record_type = 'revisit', largest, NULL) AS refers_to,
    'ok' AS status
FROM payloads
