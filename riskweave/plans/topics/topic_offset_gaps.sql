SELECT topic, partition_id,
       lag(record_offset) OVER by_offset + 1 AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER by_offset - 1 AS missing,
       lag(record_ts) OVER by_offset AS before_ts,
       record_ts AS after_ts
FROM records
WINDOW by_offset AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing > 0
