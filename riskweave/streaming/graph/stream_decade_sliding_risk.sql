SELECT timezone('UTC', (record_day - days_in::INTEGER)::TIMESTAMP) AS window_start,
       birth_year // 10 * 10 AS birth_decade,
       count(*) AS readings, avg(score) AS mean_score, max(score) AS max_score
FROM (SELECT *, unnest(range(7)) AS days_in FROM readings) JOIN newest_profiles ON email = customer
WHERE birth_year IS NOT NULL
GROUP BY ALL
