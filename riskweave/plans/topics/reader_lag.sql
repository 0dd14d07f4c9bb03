WITH positions AS (
    SELECT * FROM reader_commits
    QUALIFY row_number() OVER (
        PARTITION BY reader, topic, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
),
to_read AS (
    SELECT *, unnest((SELECT list(DISTINCT reader) FROM reader_commits)) AS reader FROM records
)
SELECT reader, topic, partition_id, next_offset,
       count(*) FILTER (next_offset IS NULL OR record_offset >= next_offset) AS unread,
       min(record_ts) FILTER (next_offset IS NULL OR record_offset >= next_offset)
           AS oldest_unread_ts,
       greatest(min(record_offset) - next_offset, 0) AS expired,
       CASE WHEN next_offset IS NULL THEN 'never_read'
            WHEN expired > 0 THEN 'lost'
            WHEN unread > 0 THEN 'behind'
            WHEN next_offset > max(record_offset) + 1 THEN 'beyond_end'
            ELSE 'current' END AS status
FROM to_read LEFT JOIN positions USING (reader, topic, partition_id)
GROUP BY reader, topic, partition_id, next_offset
