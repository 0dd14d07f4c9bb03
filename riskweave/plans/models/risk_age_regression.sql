WITH means AS (
    SELECT customer, birth_year, avg(score) AS mean_score
    FROM readings JOIN newest_profiles ON email = customer
    WHERE birth_year IS NOT NULL
    GROUP BY ALL
),
sloped AS (
    SELECT *, if(var_pop(birth_year) OVER () > 0, regr_slope(mean_score, birth_year) OVER (), 0)
               AS slope
    FROM means
)
SELECT customer, birth_year, mean_score,
       avg(mean_score) OVER () + slope * (birth_year - avg(birth_year) OVER ()) AS expected_score,
       slope
FROM sloped
