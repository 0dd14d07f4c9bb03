SELECT record_day, count(DISTINCT risk.record_order) AS records,
       count(*) FILTER (customer IS NULL) AS no_customer,
       count(DISTINCT risk.record_order) FILTER (email IS NOT NULL) AS matched,
       count(*) FILTER (customer IS NOT NULL AND email IS NULL) AS unmatched,
       count(email) AS published,
       count(email) FILTER (score IS NULL OR NOT isfinite(score)) AS unplottable
FROM risk_values AS risk LEFT JOIN profiles ON email = customer
GROUP BY record_day
