WITH kept AS (
    SELECT 'profiles' AS side, make_timestamp(epoch_us(record_ts))::DATE AS added,
           (make_timestamp(epoch_us(record_ts)) + INTERVAL 240 HOURS)::DATE AS dropped
    FROM profiles
    UNION ALL
    SELECT 'scores', record_day, (make_timestamp(epoch_us(record_ts)) + INTERVAL 73 HOURS)::DATE
    FROM risk_values WHERE customer IS NOT NULL
)
SELECT side, record_day,
       count(*) FILTER (kept.added = record_day) AS added,
       count(*) AS held,
       count(*) FILTER (dropped > record_day) AS held_if_bounded
FROM (SELECT DISTINCT side, added AS record_day FROM kept) JOIN kept USING (side)
WHERE kept.added <= record_day
GROUP BY side, record_day
