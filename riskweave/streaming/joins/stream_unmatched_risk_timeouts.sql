SELECT partition_id, record_offset, customer, score, deadline
FROM (SELECT *, record_ts + INTERVAL 1 HOUR AS deadline FROM risk_values)
WHERE customer IS NOT NULL
  AND deadline < (SELECT max(record_ts) FROM store_changes)
  AND deadline < (SELECT max(record_ts) FROM risk_events)
  AND NOT EXISTS (SELECT 1 FROM profiles WHERE email = customer AND profiles.record_ts <= deadline)
