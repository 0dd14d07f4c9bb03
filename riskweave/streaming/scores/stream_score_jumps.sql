WITH accepted AS (
    SELECT customer, risk_ts, score
    FROM readings
    WHERE risk_ts <= record_ts
    QUALIFY coalesce(risk_ts > max(risk_ts) OVER (
        PARTITION BY customer ORDER BY record_order
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT *, lag(risk_ts) OVER in_order AS previous_ts, lag(score) OVER in_order AS previous_score
FROM accepted
WINDOW in_order AS (PARTITION BY customer ORDER BY risk_ts)
QUALIFY score::DOUBLE - previous_score::DOUBLE >= 10
