WITH fields AS (
    SELECT *, unnest(['customerName', 'phone', 'birthDay']) AS field,
           unnest([customerName, phone, birthDay]) AS new_value
    FROM profiles
)
SELECT partition_id, record_offset, field, email, record_ts,
       lag(new_value) OVER in_order AS old_value, new_value
FROM fields
WINDOW in_order AS (PARTITION BY email, field ORDER BY record_order)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
