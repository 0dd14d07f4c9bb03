WITH current_versions AS (
    SELECT email, customerName, phone, birthDay, record_order FROM newest_profiles
    UNION ALL
    SELECT email, customerName, phone, birthDay, NULL
    FROM snapshot_profiles ANTI JOIN newest_profiles USING (email)
),
erased AS (
    SELECT DISTINCT version.email
    FROM current_versions AS version
    JOIN removals AS removal
        ON removal.email = version.email AND removal.birthDay = version.birthDay
        AND removal.customerName IS NOT DISTINCT FROM version.customerName
        AND removal.phone IS NOT DISTINCT FROM version.phone
    WHERE version.email != ''
      AND (version.record_order IS NULL OR removal.record_order > version.record_order)
),
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT topic, record_order, [key_text, value_text] AS texts FROM all_texts
        UNION ALL SELECT 'risk_archive', NULL, [line_text] FROM risk_archive
        UNION ALL SELECT 'customer_snapshot', NULL, [email] FROM customer_snapshot
    )
),
encoded AS (
    SELECT record_order, element FROM encoded_entries
    UNION ALL SELECT record_order, element FROM encoded_removals
    UNION ALL SELECT record_order, element FROM encoded_others
),
texts AS (
    SELECT topic, row_no, unnest(texts) AS text FROM numbered
    UNION ALL
    SELECT topic, row_no, text
    FROM numbered JOIN encoded USING (record_order) JOIN payloads USING (element)
    WHERE topic = 'store_changes'
),
held AS (
    SELECT DISTINCT topic, row_no,
           unnest([text, items[list_position(names, 'email')] ->> '$',
                   items[list_position(names, 'customer')] ->> '$']) AS email
    FROM (
        SELECT *, if(try(json_type(text)) = 'OBJECT', text, NULL) AS document,
               list_reverse(json_keys(document)) AS names,
               list_reverse(json_extract(document, '$.*')) AS items
        FROM texts
    )
)
SELECT email,
       count(*) FILTER (topic = 'store_changes') AS change_rows,
       count(*) FILTER (topic = 'risk_events') AS risk_rows,
       count(*) FILTER (topic = 'published_records') AS published_rows,
       count(*) FILTER (topic = 'customer_snapshot') AS snapshot_rows,
       count(*) FILTER (topic = 'risk_archive') AS archive_rows
FROM erased LEFT JOIN held USING (email)
GROUP BY email
