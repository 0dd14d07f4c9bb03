WITH dated AS (
    SELECT customer, score, CAST(make_timestamp(epoch_us(risk_ts)) AS DATE) AS taken_on FROM readings
)
SELECT customer, risk_day,
       count(*) FILTER (taken_on = risk_day) AS readings,
       avg(score) FILTER (taken_on = risk_day) AS day_mean,
       count(*) FILTER (risk_day - taken_on BETWEEN 0 AND 6) AS week_readings,
       avg(score) FILTER (risk_day - taken_on BETWEEN 0 AND 6) AS week_mean,
       avg(score) FILTER (risk_day - taken_on BETWEEN 7 AND 13) AS previous_week_mean
FROM (SELECT DISTINCT customer, taken_on AS risk_day FROM dated) JOIN dated USING (customer)
GROUP BY customer, risk_day
