WITH means AS (
    SELECT birthYear, customer, count(*) AS readings, avg(score) AS mean_score
    FROM readings JOIN newest_profiles ON email = customer
    GROUP BY ALL
)
SELECT birthYear,
       row_number() OVER (PARTITION BY birthYear ORDER BY mean_score DESC, customer)::INTEGER
           AS place,
       customer, readings, mean_score, avg(mean_score) OVER (PARTITION BY birthYear) AS year_mean
FROM means
QUALIFY place <= 10
