WITH records AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           row_number() OVER copies AS place, first_value(page_id) OVER copies AS response_id
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       CASE WHEN place = 1 THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN place > 1 THEN response_id END AS refers_to
FROM records
