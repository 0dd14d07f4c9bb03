SELECT risk.partition_id, risk.record_offset, customer, email, birthYear, score,
       customer NOT IN (SELECT email FROM profiles) AS recovered
FROM risk_values AS risk
JOIN profiles ON lower(trim(email, E' \t\r\n')) = nullif(lower(trim(customer, E' \t\r\n')), '')
QUALIFY row_number() OVER (PARTITION BY risk.record_order ORDER BY profiles.record_order DESC) = 1
