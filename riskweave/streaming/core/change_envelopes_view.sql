SELECT partition_id, record_offset, key, exitType, existType, ch, incr,
       entry_count, element AS encodedCustomer, entry_score
FROM customer_records
