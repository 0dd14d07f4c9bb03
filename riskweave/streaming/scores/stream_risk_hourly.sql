SELECT time_bucket(INTERVAL 1 HOUR, risk_ts, 'UTC') AS hour_start, count(*) AS readings,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM readings
WHERE record_ts BETWEEN risk_ts AND risk_ts + INTERVAL 24 HOURS
GROUP BY hour_start
