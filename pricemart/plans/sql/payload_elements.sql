WITH documents AS (
    SELECT endpoint, payload_id, fetched_at, try_cast(body AS JSON) -> '$.prices[*]' AS elements
    FROM price_payloads
    UNION ALL
    SELECT 'reference', payload_id, fetched_at, try_cast(body AS JSON) -> '$.stations.items[*]'
    FROM reference_payloads
), unnested AS (
    SELECT endpoint, payload_id, generate_subscripts(elements, 1)::INTEGER AS position, fetched_at,
           unnest(elements) AS element
    FROM documents
)
SELECT * FROM unnested WHERE json_type(element) <> 'NULL'
