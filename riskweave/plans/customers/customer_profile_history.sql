WITH marked AS (
    SELECT *, [customerName, phone, birthDay] AS document,
           document IS DISTINCT FROM lag(document) OVER (PARTITION BY email ORDER BY record_order)
               AS starts
    FROM profiles
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY email ORDER BY record_order) AS version
    FROM marked
)
SELECT email, version::INTEGER AS version, customerName, phone, birthDay,
       min(record_ts) AS valid_from,
       lead(min(record_ts)) OVER (PARTITION BY email ORDER BY version) AS valid_to,
       count(*) AS writes
FROM numbered
GROUP BY email, version, customerName, phone, birthDay
