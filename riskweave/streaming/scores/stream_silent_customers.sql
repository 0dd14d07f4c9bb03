SELECT customer, record_ts AS last_seen,
       lead(record_ts) OVER (PARTITION BY customer ORDER BY record_ts) AS resumed_at
FROM risk_values
WHERE customer IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(record_ts) FROM risk_events))
    > last_seen + INTERVAL 168 HOURS
