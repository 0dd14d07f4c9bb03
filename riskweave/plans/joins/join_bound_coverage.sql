WITH ages AS (
    SELECT risk.record_order, epoch_us(risk.record_ts) - epoch_us(profiles.record_ts) AS micros
    FROM risk_values AS risk JOIN profiles ON email = customer
)
SELECT lookback_hours, count(micros) AS pairs, count(DISTINCT record_order) AS risk_records,
       count(micros) / (SELECT nullif(count(*), 0) FROM ages) AS pair_share,
       count(DISTINCT record_order) / (SELECT nullif(count(DISTINCT record_order), 0) FROM ages)
           AS record_share
FROM (SELECT unnest([1, 6, 24, 168, 720]) AS lookback_hours)
LEFT JOIN ages ON micros BETWEEN -3600000000 AND lookback_hours * 3600000000
GROUP BY lookback_hours
