SELECT birth_year, greatest(least(floor(score::DOUBLE), 50), -50)::INTEGER AS score_bin,
       count(*) AS readings, count(DISTINCT customer) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY birth_year) AS year_share
FROM readings JOIN newest_profiles ON email = customer
WHERE birth_year IS NOT NULL
GROUP BY birth_year, score_bin
