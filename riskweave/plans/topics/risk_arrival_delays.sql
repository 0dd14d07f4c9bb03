WITH delays AS (
    SELECT record_day, epoch_us(record_ts) - epoch_us(risk_ts) AS micros,
           (micros - (micros % 1000 + 1000) % 1000) // 1000 AS delay,
           row_number() OVER (PARTITION BY record_day ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY record_day) AS n
    FROM readings
)
SELECT record_day, count(*) AS readings,
       count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay > 3600000) AS over_hour,
       count(*) FILTER (delay > 86400000) AS over_day,
       max(delay) FILTER (place = ceil(50 * n / 100)) AS p50_ms,
       max(delay) FILTER (place = ceil(95 * n / 100)) AS p95_ms,
       max(delay) FILTER (place = ceil(99 * n / 100)) AS p99_ms,
       max(delay) AS max_ms
FROM delays
GROUP BY record_day
