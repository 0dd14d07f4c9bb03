SELECT record_day, coalesce(split_part(store_key, ':', 1), '') AS key_family,
       CASE WHEN NOT is_object THEN 'broken'
            WHEN json_type(entry_list) = 'ARRAY' THEN 'add'
            WHEN json_type(member_list) = 'ARRAY' THEN 'remove'
            WHEN value IS NOT NULL THEN 'set'
            ELSE 'other' END AS kind,
       count(*) AS records, count(DISTINCT store_key) AS store_keys,
       sum(coalesce(octet_length(record_value), 0))::BIGINT AS value_bytes
FROM envelopes
GROUP BY ALL
