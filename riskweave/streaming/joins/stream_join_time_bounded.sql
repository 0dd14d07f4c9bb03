SELECT email, birthYear, customer, score, profile_ts, record_ts
FROM pairs
WHERE profile_ts BETWEEN record_ts - INTERVAL 168 HOURS AND record_ts + INTERVAL 1 HOUR
