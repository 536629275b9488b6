-- uses: payload_elements
WITH landed AS (
    SELECT endpoint, payload_id, fetched_at, body FROM price_payloads
    UNION ALL SELECT 'reference', payload_id, fetched_at, body FROM reference_payloads
), counted AS (
    SELECT endpoint, payload_id, count(*) AS elements FROM payload_elements GROUP BY ALL
)
SELECT endpoint, payload_id, fetched_at,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'failed'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN elements > 0 THEN 'ok'
            ELSE 'empty'
       END AS status,
       coalesce(elements, 0) AS element_count
FROM landed
LEFT JOIN counted USING (endpoint, payload_id)
