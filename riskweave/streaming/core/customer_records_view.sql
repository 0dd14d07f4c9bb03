SELECT partition_id, record_offset, text AS customer, customerName, email, phone, birthDay
FROM customer_records
