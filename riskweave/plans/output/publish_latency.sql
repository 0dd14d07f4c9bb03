WITH due AS (
    SELECT row_number() OVER () AS pair, email, birthYear, customer, score,
           epoch_us(greatest(profile_ts, record_ts)) AS due_at
    FROM pairs
),
waits AS (
    SELECT CAST(make_timestamp(due_at) AS DATE) AS due_day,
           (min(epoch_us(delivered.record_ts)) - due_at) // 1000 AS wait
    FROM due
    LEFT JOIN delivered
        ON delivered.email = due.email AND delivered.birthYear = due.birthYear
        AND delivered.customer = due.customer AND delivered.score IS NOT DISTINCT FROM due.score
        AND epoch_us(delivered.record_ts) >= due_at
    GROUP BY pair, due_at
)
SELECT due_day, pairs, pairs - n AS undelivered, sorted[(50 * n + 99) // 100] AS p50_ms,
       sorted[(99 * n + 99) // 100] AS p99_ms, sorted[n] AS max_ms
FROM (
    SELECT due_day, count(*) AS pairs, count(wait) AS n,
           list(wait ORDER BY wait) FILTER (wait IS NOT NULL) AS sorted
    FROM waits
    GROUP BY due_day
)
