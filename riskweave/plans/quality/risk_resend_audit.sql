SELECT first_day AS record_day,
       count(*) FILTER (sending = 1) AS readings,
       count(*) FILTER (sending = 2) AS resent,
       count(*) FILTER (sending > 1) AS copies,
       max(epoch_us(record_ts) - epoch_us(first_sent)) // 1000 AS longest_wait_ms
FROM (
    SELECT record_ts, row_number() OVER sendings AS sending,
           first(record_ts) OVER sendings AS first_sent, first(record_day) OVER sendings AS first_day
    FROM readings
    WINDOW sendings AS (PARTITION BY customer, risk_ts, score ORDER BY record_order)
)
GROUP BY first_day
