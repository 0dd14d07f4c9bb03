SELECT risk.partition_id, risk.record_offset, customer, score, birthYear,
       profiles.record_ts AS profile_ts
FROM risk_values AS risk
LEFT JOIN profiles ON email = customer AND profiles.record_ts <= risk.record_ts
WHERE customer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY risk.record_order ORDER BY profiles.record_order DESC) = 1
