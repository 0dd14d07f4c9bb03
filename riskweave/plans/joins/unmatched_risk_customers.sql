SELECT customer, count(*) AS records, max(record_ts) AS last_ts,
       CASE WHEN lower(trim(customer, E' \t\r\n'))
                 IN (SELECT lower(trim(email, E' \t\r\n')) FROM profiles) THEN 'spelling'
            WHEN customer IN (
                 SELECT email FROM entries WHERE entry_index > 0 AND birthDay IS NOT NULL)
                 THEN 'later_entry'
            WHEN customer IN (SELECT email FROM snapshot_profiles) THEN 'snapshot_only'
            ELSE 'unknown' END AS cause
FROM risk_values
WHERE customer IS NOT NULL AND customer NOT IN (SELECT email FROM profiles)
GROUP BY customer
