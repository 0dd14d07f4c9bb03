SELECT topic, partition_id, count(*) AS records,
       count(*) FILTER (lag_us > 0) AS lagging,
       count(*) FILTER (lag_us > 3600e6) AS over_hour,
       count(*) FILTER (lag_us > 86400e6) AS over_day,
       max(lag_us) // 1000 AS max_lag_ms
FROM (
    SELECT topic, partition_id,
           max(epoch_us(record_ts)) OVER (PARTITION BY topic, partition_id ORDER BY record_offset)
               - epoch_us(record_ts) AS lag_us
    FROM records
)
GROUP BY ALL
