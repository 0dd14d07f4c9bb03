WITH sides AS (
    SELECT email, coalesce(written, 0) AS profiles, coalesce(scored, 0) AS risk_records
    FROM (SELECT email, count(*) AS written FROM profiles GROUP BY ALL)
    FULL JOIN (SELECT customer AS email, count(*) AS scored FROM risk_values GROUP BY ALL)
        USING (email)
    WHERE email IS NOT NULL
)
SELECT *, profiles * risk_records AS joined_rows,
       coalesce(joined_rows / nullif(sum(joined_rows) OVER (), 0), 0) AS output_share
FROM sides
