WITH marked AS (
    SELECT *, risk_ts > lag(risk_ts) OVER (PARTITION BY customer ORDER BY risk_ts)
               + INTERVAL 30 MINUTES AS after_pause
    FROM readings
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer ORDER BY risk_ts) AS session
    FROM marked
)
SELECT customer, min(risk_ts) AS first_ts, max(risk_ts) AS last_ts, count(*) AS readings,
       avg(score) AS mean_score, max(score) AS max_score
FROM numbered
GROUP BY customer, session
