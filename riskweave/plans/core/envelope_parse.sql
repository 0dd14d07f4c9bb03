SELECT key, exitType, existType, ch, incr, entry_count AS n_entries, entry_score
FROM customer_records
