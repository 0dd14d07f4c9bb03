SELECT element AS encodedCustomer FROM customer_records
