SELECT email, birthYear, customer, score FROM pairs
