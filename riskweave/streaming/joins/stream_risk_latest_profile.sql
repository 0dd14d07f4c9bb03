SELECT risk.partition_id, risk.record_offset, customer, score, birthYear
FROM risk_values AS risk LEFT JOIN newest_profiles ON email = customer
WHERE customer IS NOT NULL
