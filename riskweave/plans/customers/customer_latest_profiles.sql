SELECT email, customerName, phone, birthDay, birthYear, writes, first_ts, last_ts
FROM newest_profiles
JOIN (
    SELECT email, count(*) AS writes, min(record_ts) AS first_ts, max(record_ts) AS last_ts
    FROM profiles GROUP BY email
) USING (email)
