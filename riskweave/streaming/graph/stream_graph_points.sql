SELECT email, birthYear, score, risk_ts
FROM readings JOIN newest_profiles ON email = customer
WHERE risk_ts <= readings.record_ts
QUALIFY row_number() OVER (PARTITION BY email ORDER BY risk_ts DESC, readings.record_order DESC) = 1
