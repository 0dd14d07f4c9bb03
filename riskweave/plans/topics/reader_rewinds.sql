SELECT reader, topic, partition_id, committed_at,
       lag(max(next_offset)) OVER (PARTITION BY reader, topic, partition_id ORDER BY committed_at)
           AS from_offset,
       max(next_offset) AS to_offset,
       from_offset - to_offset AS offsets_back
FROM reader_commits
GROUP BY reader, topic, partition_id, committed_at
QUALIFY offsets_back > 0
