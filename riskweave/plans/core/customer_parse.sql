SELECT customerName, email, phone, birthDay FROM customer_records
