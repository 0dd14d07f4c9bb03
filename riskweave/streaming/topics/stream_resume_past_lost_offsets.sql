WITH positions AS (
    SELECT partition_id, next_offset FROM reader_commits
    WHERE reader = 'enricher' AND topic = 'risk_events'
    QUALIFY row_number() OVER (
        PARTITION BY partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
)
SELECT partition_id, record_offset, customer, score
FROM risk_values LEFT JOIN positions USING (partition_id)
WHERE next_offset IS NULL OR record_offset >= next_offset
