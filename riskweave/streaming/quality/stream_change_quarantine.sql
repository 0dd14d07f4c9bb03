SELECT partition_id, record_offset, store_key,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'no_value'
            WHEN NOT is_object THEN 'bad_envelope'
            WHEN element IS NULL THEN 'no_entry'
            WHEN text IS NULL THEN 'bad_base64'
            WHEN NOT is_document THEN 'not_a_document'
            WHEN email IS NULL THEN 'no_email'
            WHEN birthDay IS NULL THEN 'no_birth_day' END AS reason
FROM customer_records
WHERE reason IS NOT NULL
