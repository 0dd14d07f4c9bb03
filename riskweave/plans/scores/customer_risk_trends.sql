WITH fits AS (
    SELECT customer, count(*) AS readings, min(record_day) AS first_day, max(record_day) AS last_day,
           regr_slope(score, day) AS slope, regr_intercept(score, day) + slope * max(day) AS level
    FROM (SELECT *, record_day - DATE '1970-01-01' AS day FROM readings)
    GROUP BY customer
    HAVING count(DISTINCT day) >= 3
)
SELECT customer, readings, first_day, last_day,
       if(abs(slope) < 1e-9, 0, slope) AS slope_per_day,
       if(abs(level) < 1e-9, 0, level) AS current_level
FROM fits
