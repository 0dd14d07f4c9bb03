WITH RECURSIVE contacts AS (
    SELECT DISTINCT email, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits
    FROM (SELECT email, phone FROM profiles UNION ALL SELECT email, phone FROM customer_snapshot)
    WHERE email IS NOT NULL
),
spokes AS (
    SELECT email, max(email) OVER (PARTITION BY digits) AS hub FROM contacts WHERE digits IS NOT NULL
),
links AS (SELECT email AS near, hub AS far FROM spokes UNION SELECT hub, email FROM spokes),
-- Every e-mail passes the least e-mail that it has heard of to its neighbours, until none is news.
labels(email, group_email) USING KEY (email) AS (
    SELECT DISTINCT email, email FROM contacts
    UNION ALL
    SELECT far, min(news.group_email)
    FROM labels AS news
    JOIN links ON near = news.email
    JOIN recurring.labels AS known ON known.email = far
    WHERE news.group_email < known.group_email
    GROUP BY far
)
SELECT email, group_email, count(*) OVER (PARTITION BY group_email) AS group_size FROM labels
