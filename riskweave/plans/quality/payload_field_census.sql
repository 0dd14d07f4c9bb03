WITH documents AS (
    SELECT 'envelope' AS document, value_text AS text, record_ts,
           ['key', 'exitType', 'ch', 'incr', 'zSetEntries'] AS known
    FROM envelopes WHERE is_object
    UNION ALL
    SELECT 'entry', entry::VARCHAR, record_ts, ['element', 'score']
    FROM customer_records WHERE json_type(entry) = 'OBJECT'
    UNION ALL
    SELECT 'payload', text, record_ts, ['customerName', 'email', 'phone', 'birthDay']
    FROM customer_records WHERE is_document
    UNION ALL
    SELECT 'risk', value_text, record_ts, ['customer', 'score', 'riskDate']
    FROM risk_values WHERE is_object
),
fields AS (
    SELECT *, list_reverse(json_keys(text)) AS names,
           list_reverse(json_extract(text, '$.*')) AS items,
           unnest(list_distinct(json_keys(text))) AS field
    FROM documents
)
SELECT document, field,
       CASE json_type(items[list_position(names, field)])
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS records, min(record_ts) AS first_seen, max(record_ts) AS last_seen,
       list_contains(known, field) AS declared
FROM fields
GROUP BY ALL
