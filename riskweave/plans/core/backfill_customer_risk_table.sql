SELECT email, birthYear, customer, score, record_day FROM pairs
