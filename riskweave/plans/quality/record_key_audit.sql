WITH judged AS (
    SELECT topic, partition_id, key_text,
           CASE WHEN key_text IS NULL THEN 'missing'
                WHEN subject IS NULL THEN 'unchecked'
                WHEN key_text = subject THEN 'same'
                WHEN lower(trim(key_text, E' \t\r\n')) = lower(trim(subject, E' \t\r\n'))
                    THEN 'respelling'
                ELSE 'different' END AS verdict
    FROM (
        SELECT topic, partition_id, key_text, store_key AS subject FROM envelopes
        UNION ALL SELECT topic, partition_id, key_text, customer FROM risk_values
    )
)
SELECT topic, verdict, count(*) AS records, count(DISTINCT key_text) AS keys,
       count(DISTINCT key_text) FILTER (spread > 1) AS split_keys
FROM (
    SELECT *, count(DISTINCT partition_id) OVER (PARTITION BY topic, verdict, key_text) AS spread
    FROM judged
)
GROUP BY ALL
