SELECT text AS customer FROM customer_records
